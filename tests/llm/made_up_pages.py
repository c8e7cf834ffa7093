"""Synthetic web pages in varied layouts, with ground-truth main text. Contains no real content."""

import random
import re

from tests.llm import made_up

# Template placeholders: `@` is a paragraph, `~` a short phrase and `%` a list of links.
PARAGRAPH = "<p>@</p>"
ARTICLE_PARTS = [
    *[PARAGRAPH] * 6,
    "<p>Yes.</p>",
    "<h2>~</h2><p>@</p>",
    "<p>@ <a href=/x>~</a> @</p>",
    "<ul><li>~<li>~<li>@</ul>",
    "<blockquote><p>@</p></blockquote>",
    "<table><tr><th>~<th>~<tr><td>~<td>12</table>",
    "<div class=highlight><pre>~ = ~</pre></div><p>@</p>",
    "<div class=callout><p>@</p></div><p>@</p>",
    "<figure><img src=x><figcaption>~</figcaption></figure>",
    "<section id=social-history><h2>~</h2><p>@</p></section>",
    "<section class=legal-background><h2>~</h2><p>@</p><p>@</p></section>",
    "<section id=navigation><h2>Navigation</h2><p>@</p></section>",
    "<p class=notice>@</p><p>@</p>",
]
INLINE_BOILERPLATE = [
    "<div class=ad>@</div>",
    "<div class='advert-box wide'><p>@</p></div>",
    "<aside><h3>~</h3><p>@</p></aside>",
    "<div class=newsletter><p>@</p><form><input></form></div>",
    "<div class=related><h3>~</h3>%</div>",
    "<div role=complementary><p>@</p></div>",
]
COMMENTS = [
    "<div><b>~</b><p>@</p></div>",
    "<article class=comment><header>~</header><p>@</p></article>",
    "<div class='c even'><p>@</p><p>@</p><span>~</span></div>",
]
COMMENT_SECTIONS = [
    "<section id=comments>{}</section>",
    "<section><h2>4 Responses</h2>{}</section>",
    "<div class=talk><h3>~</h3>{}</div>",
]
ARTICLES = [
    "<article>{title}{body}</article>{comments}",
    "<article>{title}{body}{comments}</article>",
    "<article><header>{title}</header><div class=text>{body}</div><footer>~</footer></article>",
    "{title}<article class='story comments-closed'>{body}</article>{comments}",
    "<div class=post>{title}<div class='post-body ads-allowed'>{body}</div></div>{comments}",
    "<div>{title}{body}</div>{comments}",
    "<div>{title}<div class=x1>{body}</div>{comments}</div>",
]
SIDEBARS = [
    "",
    "<aside><p>@</p>%</aside>",
    "<div id=sidebar><p>@</p><p>@</p></div>",
    "<div class=w-25><h3>~</h3><p>@</p>%</div>",
]
PAGE_LAYOUTS = [
    "<main>{article}</main>{sidebar}",
    "<main>{sidebar}<div class=w-75>{article}</div></main>",
    "<div id=content><div class=w-75>{article}</div>{sidebar}</div>",
    "<div class='layout sidebar-right'><div>{article}</div>{sidebar}</div>",
    "<table><tr><td>%<td>{article}<td>{sidebar}</table>",
]
HEADERS = [
    "<header><h1>~</h1><nav>%</nav></header>",
    "<div class=masthead><a href=/>~</a></div><div>%</div>",
    "<div id=consent><p>@</p></div><nav>%</nav>",
    "<div>We use cookies. <a href=/p>Privacy policy</a></div><div>%</div>",
]
FOOTERS = [
    "<footer><p>@</p>%</footer>",
    "<div class=site-footer>@</div>",
    "<div>© ~</div>",
]
WRAPPERS = ["{}", "{}", "<div id=page>{}</div>", "<form>{}</form>"]


def page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def render(template: str) -> str:
        def generate_text(placeholder: re.Match) -> str:
            if placeholder[0] == "~":
                return made_up.prose(rng.getrandbits(32), rng.randint(1, 5))
            return f"{made_up.prose(rng.getrandbits(32), rng.randint(8, 70))}."

        return re.sub(
            "[@~]",
            generate_text,
            template.replace("%", f"<ul>{'<li><a href=/>~</a>' * 5}</ul>"),
        )

    title = render(rng.choice(["<h1>~</h1>"] * 4 + ["<h2>~</h2>"]))
    templates = [PARAGRAPH, PARAGRAPH, *rng.choices(ARTICLE_PARTS, k=rng.randint(0, 8))]
    parts = [render(template) for template in templates]
    ground_truth = " ".join(re.sub("<[^>]*>", " ", title + "".join(parts)).split())
    for template in rng.choices(INLINE_BOILERPLATE, k=rng.randint(0, 2)):
        parts.insert(rng.randint(1, len(parts)), render(template))
    comments = rng.choice(["", *COMMENT_SECTIONS]).format(
        rng.choice(COMMENTS) * rng.randint(2, 9)
    )
    article = rng.choice(ARTICLES).format(
        title=title, body="".join(parts), comments=comments
    )
    content = rng.choice(PAGE_LAYOUTS).format(
        article=article, sidebar=rng.choice(SIDEBARS)
    )
    body = rng.choice(WRAPPERS).format(
        rng.choice(HEADERS) + content + rng.choice(FOOTERS)
    )
    return render(f"<html><body>{body}</body></html>"), ground_truth
