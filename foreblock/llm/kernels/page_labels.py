"""Classify page blocks as content or boilerplate using a per-block classifier with min-cut smoothing."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa

from foreblock.llm.kernels.html_blocks import Block, Element, Page
from foreblock.llm.kernels.min_cut import find_min_cut_source_side

# Tags, ARIA roles and class/id keywords that commonly identify page sections.
BOILERPLATE_LANDMARKS = frozenset(
    """alert alertdialog aside banner complementary contentinfo dialog footer form header menu menubar nav navigation
    search toolbar""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)

_NAME_WORD = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+|([a-z]+)")
_LEGAL_NOTICE = re.compile(
    r"(?i)©|all rights reserved|privacy policy|terms of (?:use|service)|uses? cookies"
)
_SENTENCE_ENDS = tuple('.!?:"”»。！？')
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_BOILERPLATE_CUES = frozenset(["in_landmark", "in_boilerplate_name"])
_LONG_BLOCK_LENGTH = 400
_MAX_TREE_DISTANCE = 8
_CAPACITY_PER_NAT = 100


def extract_block_features(page: Page) -> list[Counter]:
    """Return each block's text features and the fraction of its text covered by each markup cue."""
    cues = _collect_markup_cues(page)
    block_features = []
    for block in page.blocks:
        features, total_length = Counter(bias=1), sum(
            length for length, _ in block.runs
        )
        for length, element in block.runs:
            for cue in cues[element]:
                features[cue] += length / total_length
        features["log_length"] = math.log(min(len(block.text), _LONG_BLOCK_LENGTH))
        features["ends_sentence"] = block.text.endswith(_SENTENCE_ENDS)
        features["heading"] = block.element.tag in _HEADINGS
        features["legal_notice"] = not features["in_article"] and bool(
            _LEGAL_NOTICE.search(block.text)
        )
        block_features.append(features)
    if any(
        features["in_article"] and _BOILERPLATE_CUES.isdisjoint(features)
        for features in block_features
    ):
        for features in block_features:
            features["beside_article"] = 1 - features["in_article"]
    return block_features


def smoothness_edges(
    blocks: list[Block], adjacency: float, proximity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield edges between consecutive blocks, weighted by inverse DOM distance, and between sibling blocks."""
    last_child_by_parent = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, adjacency / max(1, distance - 1)
        if block.element.parent in last_child_by_parent:
            yield last_child_by_parent[block.element.parent], index, proximity
        last_child_by_parent[block.element.parent] = index


def label_blocks(
    page: Page, weights: Mapping[str, float], adjacency: float, proximity: float
) -> list[bool]:
    """Return whether each block is content under the minimum-cost labelling.

    A block's two label costs differ by its log odds, so the log odds set the capacity of its source or sink edge.
    """
    log_odds = (
        sum(weights[name] * value for name, value in features.items())
        for features in extract_block_features(page)
    )
    edges = smoothness_edges(page.blocks, adjacency, proximity)
    terminal_capacities = [round(_CAPACITY_PER_NAT * logit) for logit in log_odds]
    return find_min_cut_source_side(
        terminal_capacities,
        ((u, v, round(_CAPACITY_PER_NAT * cost)) for u, v, cost in edges),
    )


def main_texts(
    weights: Mapping[str, float], adjacency: float, proximity: float, html: pa.Array
) -> tuple:
    """Return each page's main text, total block count and content block count."""
    results = []
    for page in _parse_pages(html):
        labels = label_blocks(page, weights, adjacency, proximity)
        content_texts = [
            block.text for block, is_content in zip(page.blocks, labels) if is_content
        ]
        results.append(("\n".join(content_texts), len(labels), len(content_texts)))
    return tuple(zip(*results))


def labelled_blocks(names: list[str], html: pa.Array, text: pa.Array) -> tuple[list]:
    """Return each page's blocks as (label, feature vector) pairs. A block is positive if it is a line of ``text``."""
    page_examples = []
    for page, reference_text in zip(_parse_pages(html), text.to_pylist()):
        lines = set(reference_text.split("\n"))
        featurized = zip(page.blocks, extract_block_features(page))
        page_examples.append(
            [
                (float(block.text in lines), [float(features[name]) for name in names])
                for block, features in featurized
            ]
        )
    return (page_examples,)


def _parse_pages(html: pa.Array) -> Iterator[Page]:
    return (
        Page((source or b"").decode("utf-8-sig", "replace"))
        for source in html.cast("binary").to_pylist()
    )


def _collect_markup_cues(page: Page) -> dict[Element, frozenset[str]]:
    """Map each element to its markup cues, including those inherited from ancestors."""
    cues = {None: frozenset()}
    wrappers = _find_page_wrappers(page)
    for element in page.elements:
        inherited, attributes = cues[element.parent], element.attributes
        tag_and_role = {element.tag, attributes.get("role")}
        words = set()
        if attributes and element.tag not in ("html", "body"):
            words = set(
                _NAME_WORD.findall(
                    " ".join(
                        attributes.get(name, "") for name in ("class", "id", "itemprop")
                    )
                )
            )
        # A header inside an article holds the article's title, so don't treat it as site boilerplate.
        exempt = (
            {"header"}
            if "in_article" in inherited or words & {"article", "entry", "post"}
            else set()
        )
        element_cues = {
            "in_link": element.tag == "a" and "href" in attributes,
            "in_article": "article" in tag_and_role or "articlebody" in words,
            "in_main": "main" in tag_and_role,
            "in_content_name": words & CONTENT_WORDS,
            "in_landmark": element not in wrappers
            and (tag_and_role - exempt) & BOILERPLATE_LANDMARKS,
            "in_boilerplate_name": element not in wrappers
            and (words - exempt) & BOILERPLATE_WORDS,
        }
        cues[element] = inherited.union(
            cue for cue, present in element_cues.items() if present
        )
    return cues


def _find_page_wrappers(page: Page) -> set[Element]:
    """Return elements that contain an ``h1`` or ``main`` and most of the page's text, regardless of tag or class."""
    text_lengths, heading_ancestors = Counter(), set()
    for block in page.blocks:
        text_lengths[block.element] += len(block.text)
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag in ("h1", "main") or element in heading_ancestors:
            heading_ancestors.add(element.parent)
    return {
        element
        for element in heading_ancestors
        if 2 * text_lengths[element] > text_lengths[None]
    }


def _tree_distance(first: Element, second: Element) -> int:
    distance = 0
    while first is not second and distance < _MAX_TREE_DISTANCE:
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
        distance += 1
    return distance
