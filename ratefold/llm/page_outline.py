"""Analyze a page's DOM to flag likely boilerplate elements and locate the main article.

Flags are heuristic signals, not final classifications. Flags on an element that wraps the article,
such as a form around the whole page or `class="post comments-open"`, are ignored.
"""

import math
import re
from collections import Counter, defaultdict

from ratefold.llm.html_blocks import BLOCK_TAGS, HEADING_TAGS, Block, Element, Page

# Element bit flags. The first four are evidence that an element is not main content.
LANDMARK, NAMED, VAGUELY_NAMED, RECORD, ARTICLE, MAIN, TITLED = (
    1 << bit for bit in range(7)
)
BOILERPLATE_MASK = LANDMARK | NAMED

# Tags and ARIA roles that indicate boilerplate.
LANDMARK_TAGS = frozenset("aside dialog footer form menu nav search".split())
LANDMARK_ROLES = frozenset(
    """alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
# Keywords in classes and ids. Ambiguous ones appear in articles about as often as in boilerplate.
ARTICLE_NAMES = frozenset("article articlebody entry hentry post story".split())
MAIN_NAMES = frozenset("content main".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus footer gdpr login masthead menu
    menubar modal nav navbar navigation newsletter pager pagination paywall popup promo replies
    respond sidebar signup sponsor sponsored subscribe toolbar topbar widget""".split()
)
AMBIGUOUS_NAMES = frozenset(
    """alert author banner bio dialog disclaimer discussion foot legal notice overlay promotion
    recommended related reply responses search share sharing social subscription tags
    trending""".split()
)
# In priority order: a class or id gets the first flag with a matching keyword.
NAMES_BY_FLAG = {
    NAMED: BOILERPLATE_NAMES,
    VAGUELY_NAMED: AMBIGUOUS_NAMES,
    ARTICLE: ARTICLE_NAMES,
    MAIN: MAIN_NAMES,
}
# Modifier classes such as `has-sidebar` or `tag-social` do not identify the element's role.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:[\d,]+|no|one|readers?'?|user) (?:comments?|responses?|repl(?:y|ies)|thoughts?)"
    r"(?: (?:on|to) .*|\W*)|comments[\W\d]*|(?:leave|post|add) an? (?:comment|reply)\W*",
    re.IGNORECASE,
)

# Tags that structure body text without starting a separate container.
FLOW_TAGS = HEADING_TAGS | frozenset(
    """blockquote caption dd details dl dt figcaption figure hgroup li ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Length limit for a byline, such as an author name or a date.
BYLINE_CHARS = 60
# A table cell with more non-link text than this is treated as a layout column.
CELL_CHARS = 500
# Per-flag multipliers applied to text scores when locating the article.
PENALTY_FACTORS = {LANDMARK: 0.1, NAMED: 0.15, VAGUELY_NAMED: 0.5, RECORD: 0.2}
BOOST_FACTORS = {ARTICLE: 3, MAIN: 1.5, TITLED: 3}


class Outline:
    """Structural features of a page. Lists are indexed by element, or by block where so named.

    `core` is the element whose own paragraphs score highest. The spine consists of the core,
    similar containers, and the core's ancestors up to the article or the headline. An element is
    `in_flow` if only flow elements (sections, lists, etc.) separate it from the spine. Its `box` is
    the outermost enclosing element that is neither on the spine nor an in-flow section.
    """

    def __init__(self, page: Page):
        self._elements = page.elements
        self._blocks = page.blocks
        self.tag_of_block = [self._own(block).tag for block in page.blocks]
        self._total_blocks()
        self._own_marks = self._read_marks()
        self.block_is_from_readers = self._readers_sections()
        self.core, self._paragraph_style = self._find_core()
        self._path = {self.core, *self._ancestors(self.core)}
        self.marks = self._inherited_marks()
        self.headline = self._find_headline()
        self._trace_flow()

    def _total_blocks(self) -> None:
        """Aggregate each element's `prose` and `links` character counts and its block range."""
        size = len(self._elements)
        self.prose, self.links = [0.0] * size, [0.0] * size
        self._first, self._last = [len(self._blocks)] * size, [-1] * size
        for block_idx, block in enumerate(self._blocks):
            owner = self._elements[block.element].block
            links = len(block.text) * block.link_share
            self._add(owner, len(block.text) - links, links, block_idx, block_idx)
        for index in range(size - 1, 0, -1):
            if self._last[index] >= 0:
                totals = (
                    self.prose[index],
                    self.links[index],
                    self._first[index],
                    self._last[index],
                )
                self._add(self._elements[index].parent, *totals)

    def _add(
        self, index: int, prose: float, links: float, first: int, last: int
    ) -> None:
        self.prose[index] += prose
        self.links[index] += links
        self._first[index] = min(self._first[index], first)
        self._last[index] = max(self._last[index], last)

    def _read_marks(self) -> list[int]:
        """Compute each element's own flags.

        `RECORD` is set on repeated siblings that start or end with a byline, such as comments.
        """
        flags = []
        in_content = []
        sibling_groups = defaultdict(list)
        for index, element in enumerate(self._elements):
            first = self._first[index]
            last = self._last[index]
            is_titled = (
                element.names and last >= 0 and self.tag_of_block[first] in HEADING_TAGS
            )
            parent_in_content = bool(index) and in_content[element.parent]
            flags.append(
                _compute_element_flags(
                    element,
                    self._blocks[first].text if is_titled else "",
                    parent_in_content,
                )
            )
            in_content.append(
                parent_in_content or bool(flags[index] & (ARTICLE | MAIN))
            )
            if (
                first < last
                and element.tag not in FLOW_TAGS
                and self._has_byline(first, last)
            ):
                sibling_groups[
                    element.parent, element.tag, *element.classes.split()[:1]
                ].append(index)
        for (parent, *_), siblings in sibling_groups.items():
            if len(siblings) > 1:
                other_prose = self.prose[parent] - sum(
                    self.prose[index] for index in siblings
                )
                for index in (
                    [*siblings, parent] if other_prose < BYLINE_CHARS else siblings
                ):
                    flags[index] |= RECORD
        return flags

    def _has_byline(self, first: int, last: int) -> bool:
        opens_section = self.tag_of_block[first] in ("h1", "h2")
        return not opens_section and (self._is_byline(first) or self._is_byline(last))

    def _is_byline(self, block_idx: int) -> bool:
        block = self._blocks[block_idx]
        is_subheading = self.tag_of_block[block_idx] == "h3" and not block.link_share
        return (
            len(block.text) < BYLINE_CHARS
            and block.text[-1] not in ".!?"
            and not is_subheading
        )

    def _readers_sections(self) -> list[bool]:
        """Return a mask of the blocks that are in a comment section.

        A section runs from a heading such as "3 comments" to the end of that heading's parent, or
        to the next heading of the same or a higher level.
        """
        mask, section_end, level = [], -1, ""
        for block_idx, (block, tag) in enumerate(
            zip(self._blocks, self.tag_of_block, strict=True)
        ):
            if tag in HEADING_TAGS and (block_idx > section_end or tag <= level):
                is_start = tag != "h1" and COMMENTS_HEADING_PATTERN.fullmatch(
                    block.text
                )
                section_end = self._last[self._own(block).parent] if is_start else -1
                level = tag
            mask.append(block_idx <= section_end)
        return mask

    def _inherited_marks(self) -> list[int]:
        flags = [0] * len(self._elements)
        for index, (element, own_flags) in enumerate(
            zip(self._elements, self._own_marks, strict=True)
        ):
            flags[index] = (
                0 if index in self._path else flags[element.parent] | own_flags
            )
        return flags

    def _find_core(self) -> tuple[int, tuple[str, str]]:
        """Return the top-scoring container and the (tag, classes) of its dominant paragraphs."""
        containers = self._containers()
        scores = defaultdict(Counter)
        block_containers = [
            containers[self._elements[block.element].block] for block in self._blocks
        ]
        titled = (
            c
            for c, tag in zip(block_containers, self.tag_of_block, strict=True)
            if tag == "h1"
        )
        factors = self._prose_factors(
            {self._past_header(container) for container in titled}
        )
        for block_idx, (block, container) in enumerate(
            zip(self._blocks, block_containers, strict=True)
        ):
            owner = self._own(block)
            prose = (BYLINE_CHARS + len(block.text)) * (1 - block.link_share)
            is_aside = (
                self.block_is_from_readers[block_idx]
                or self._past_header(container) != container
            )
            penalty = PENALTY_FACTORS[RECORD] if is_aside else 1
            scores[container][owner.tag, owner.classes] += (
                prose * factors[block.element] * penalty
            )
        if not scores:
            return 0, ("", "")
        core = max(scores, key=lambda container: scores[container].total())
        return core, scores[core].most_common(1)[0][0]

    def _past_header(self, index: int) -> int:
        """Return the parent's index for a `<header>` element, otherwise `index`."""
        element = self._elements[index]
        return element.parent if element.tag == "header" else index

    def _prose_factors(self, titled: set[int]) -> list[float]:
        """Compute each element's score multiplier.

        Penalties compound along the path from the root, but each boost applies only once.
        """
        factors = [1.0] * len(self._elements)
        seen = [0] * len(self._elements)
        for index, (element, flags) in enumerate(
            zip(self._elements, self._own_marks, strict=True)
        ):
            flags |= TITLED * (index in titled)
            factors[index], inherited = factors[element.parent], seen[element.parent]
            seen[index] = inherited | flags
            if flags:
                new_flags = flags & ~inherited
                factors[index] *= math.prod(
                    f for flag, f in PENALTY_FACTORS.items() if flag & flags
                )
                factors[index] *= math.prod(
                    f for flag, f in BOOST_FACTORS.items() if flag & new_flags
                )
        return factors

    def _containers(self) -> list[int]:
        """Map each element to its nearest container, skipping plain paragraphs and sections.

        An element can be its own container.
        """
        containers = [0]
        for index, element in enumerate(self._elements[1:], 1):
            breaks_flow = element.tag in BLOCK_TAGS and element.tag not in FLOW_TAGS
            has_content_flag = self._own_marks[index] & (ARTICLE | MAIN)
            if self._first[index] < self._last[index]:
                is_container = breaks_flow or has_content_flag or element.tag == "td"
            else:
                is_column = element.tag == "td" and self.prose[index] > CELL_CHARS
                is_container = is_column or (breaks_flow and has_content_flag)
            containers.append(index if is_container else containers[element.parent])
        return containers

    def _find_headline(self) -> int | None:
        """Return the block index of the headline, if any.

        Prefer the first `<h1>` in the core, then the last one before it, then any heading at or
        just before the start of the core.
        """
        start = self._first[self.core]
        end = self._last[self.core]
        headings = [
            block_idx
            for block_idx, tag in enumerate(self.tag_of_block[: end + 1])
            if tag in HEADING_TAGS
            and not self.marks[self._blocks[block_idx].element] & BOILERPLATE_MASK
        ]
        titles = [i for i in headings if self.tag_of_block[i] == "h1"]
        candidates = titles or [i for i in headings if start - 2 <= i <= start]
        return min(candidates, key=lambda i: (i < start, abs(i - start)), default=None)

    def _article_and_scope(self) -> tuple[int | None, int]:
        """Return the `ARTICLE` element enclosing the core, if any, and the root of the spine."""
        articles = [index for index in self._path if self._own_marks[index] & ARTICLE]
        start = self._first[self.core] if self.headline is None else self.headline
        ancestor = max(index for index in self._path if self._first[index] <= start)
        # Prefer the innermost article that also contains the headline, else the outermost below it.
        article = max(
            (i for i in articles if i <= ancestor), default=min(articles, default=None)
        )
        if self._elements[ancestor].tag in ("", "html", "body"):
            ancestor = self.core
        return article, ancestor if article is None else min(ancestor, article)

    def _trace_flow(self) -> None:
        (article, scope), core = self._article_and_scope(), self._elements[self.core]
        size = len(self._elements)
        is_one_block = self._first[self.core] == self._last[self.core]
        self.in_article, self.in_core, self.in_flow, in_scope = (
            [False] * size for _ in range(4)
        )
        self.box = [0] * size
        for index, element in enumerate(self._elements):
            parent = element.parent
            in_scope[index] = index == scope or in_scope[parent]
            is_near = in_scope[index] or (
                is_one_block and parent == core.parent and core.classes
            )
            is_similar = bool(is_near) and _are_similar_containers(element, core)
            is_spine = is_similar or (in_scope[index] and index in self._path)
            self.in_article[index] = index == article or self.in_article[parent]
            self.in_core[index] = (
                index == self.core or is_similar or self.in_core[parent]
            )
            self.in_flow[index] = is_spine or (
                self.in_flow[parent] and self._runs_on(index)
            )
            is_section = self.in_flow[index] and element.tag == "section"
            if not (is_spine or is_section or index in self._path):
                self.box[index] = self.box[parent] or index

    def _runs_on(self, index: int) -> bool:
        """Return whether an element continues the surrounding text, like the core's paragraphs."""
        element = self._elements[index]
        is_one_block = self._first[index] == self._last[index]
        if element.tag in FLOW_TAGS or element.tag not in BLOCK_TAGS:
            return True
        return is_one_block and (element.tag, element.classes) == self._paragraph_style

    def _ancestors(self, index: int) -> list[int]:
        ancestors = []
        while index:
            ancestors.append(index := self._elements[index].parent)
        return ancestors

    def _own(self, block: Block) -> Element:
        return self._elements[self._elements[block.element].block]


def _are_similar_containers(a: Element, b: Element) -> bool:
    """Return whether two containers look like parts of the same text.

    They must both be divs or both be sections, and either share classes or be classless siblings.
    """
    same_style = (
        a.tag == b.tag and a.tag in ("div", "section") and a.classes == b.classes
    )
    return same_style and (bool(a.classes) or a.parent == b.parent)


def _compute_element_flags(element: Element, title: str, in_content: bool) -> int:
    """Compute an element's flags from its own tag, ARIA role, classes and id.

    An id that repeats the element's title is only an anchor and is ignored. A header inside the
    content belongs to the article rather than the site. Conflicting boilerplate and article names
    are treated as ambiguous.
    """
    name_flags = 0
    for name in element.names.split() if element.tag not in ("html", "body") else ():
        words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
        is_anchor = name not in element.classes and words == NAME_WORD_PATTERN.findall(
            title.lower()
        )
        if MODIFIER_WORDS.isdisjoint(words) and not is_anchor:
            matched = (
                flag
                for flag, keywords in NAMES_BY_FLAG.items()
                if not keywords.isdisjoint(words)
            )
            name_flags |= next(matched, NAMED * ("header" in words and not in_content))
    if name_flags & NAMED and name_flags & ARTICLE:
        name_flags = name_flags & ~NAMED | VAGUELY_NAMED
    is_landmark = element.tag in LANDMARK_TAGS or (
        element.tag == "header" and not in_content
    )
    return (
        name_flags
        | LANDMARK * (is_landmark or element.role in LANDMARK_ROLES)
        | ARTICLE * ("article" in (element.tag, element.role))
        | MAIN * ("main" in (element.tag, element.role))
    )
