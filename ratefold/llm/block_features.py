"""Text, position and markup features for classifying HTML blocks as content or boilerplate."""

import math
import re
from typing import NamedTuple

import numpy as np

from ratefold.llm.html_blocks import HEADING_TAGS, Page
from ratefold.llm.page_outline import (
    BOILERPLATE_MASK,
    LANDMARK,
    NAMED,
    RECORD,
    VAGUELY_NAMED,
    Outline,
)

BOILERPLATE_NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|copyright|cookies|privacy policy|terms of (?:use|service)"
    r"|subscribe|newsletter|sign (?:in|up)|log in|advertisement|sponsored|share (?:this|on))\b"
)
MAX_NOTICE_CHARS = 250
SENTENCE_TERMINATORS = tuple('.!?…。"”)')


class Features(NamedTuple):
    """Feature vector for one block. See `Outline` for the page-structure terminology."""

    bias: float
    log_length: float
    link_share: float
    ends_sentence: float
    is_heading: float
    sounds_like_notice: float
    under_readers_heading: float
    is_headline: float
    in_core_or_article: float
    in_article: float
    in_flow: float
    amid_flow: float
    after_flow: float
    box_prose_share: float
    box_link_share: float
    in_record: float
    in_landmark: float
    named_as_furniture: float
    vaguely_named: float


def extract_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row of `Features` per block."""
    outline, rows = Outline(page), []
    paragraph_indices = [
        index
        for index, block in enumerate(page.blocks)
        if outline.in_flow[block.element] and block.link_share < 0.5
        if not (
            outline.marks[block.element] & BOILERPLATE_MASK
            or outline.block_is_from_readers[index]
        )
    ] or [len(page.blocks)]
    for index, block in enumerate(page.blocks):
        text = block.text
        element = block.element
        flags = outline.marks[block.element]
        in_flow = outline.in_flow[element]
        in_article = outline.in_article[element]
        container = (
            outline.box[page.elements[element].block] or page.elements[element].block
        )
        features = Features(
            bias=1,
            log_length=math.log1p(min(len(text), 1000) / 30),
            link_share=block.link_share,
            ends_sentence=text.endswith(SENTENCE_TERMINATORS),
            is_heading=outline.tag_of_block[index] in HEADING_TAGS,
            sounds_like_notice=len(text) <= MAX_NOTICE_CHARS
            and bool(BOILERPLATE_NOTICE_PATTERN.search(text.lower())),
            under_readers_heading=outline.block_is_from_readers[index],
            is_headline=index == outline.headline,
            in_core_or_article=in_flow or in_article or outline.in_core[element],
            in_article=in_article,
            in_flow=in_flow,
            amid_flow=paragraph_indices[0] < index < paragraph_indices[-1],
            after_flow=index > paragraph_indices[-1],
            box_prose_share=outline.prose[container] / (1 + outline.prose[0]),
            box_link_share=outline.links[container]
            / (outline.links[container] + outline.prose[container]),
            in_record=bool(flags & RECORD),
            in_landmark=bool(flags & LANDMARK),
            named_as_furniture=bool(flags & NAMED),
            vaguely_named=bool(flags & VAGUELY_NAMED),
        )
        rows.append(features)
    return np.array(rows, np.float64).reshape(-1, len(Features._fields))
