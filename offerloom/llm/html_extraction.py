"""Extract the main text of web pages using tag-path ratios.

Article paragraphs share the same path of tags and classes from the root, and are long and
punctuated, unlike menus and notices (Wu, Li, Hu and Wu, "Web news extraction via path ratios").
For each path:

1. Compute the text length and punctuation count, both in total and per container.
2. Smooth those four features with those of the neighbouring blocks' paths.
3. Combine them into one score, their geometric mean, and boost it near the headline.
4. Select paths that score close to the maximum as content. Also select weaker paths in the same
   container, so that an article retains its headings, lists and one-word paragraphs.

Link text is excluded from scoring. So is text that the markup identifies as boilerplate, such as
``<nav>`` or ``class="comments"``, because long reader comments have the same ratios as an article.
Pages are processed within their input partitions, without a shuffle.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from offerloom.llm.columns import (
    apply_in_batches,
    configure_session,
    sanitize_text,
    with_struct_fields,
)
from offerloom.llm.html_blocks import BLOCK_TAGS, HEADINGS, Element, ParsedPage

# Minimum fraction of the best score for a path anywhere, and for one in the article's container.
STRONG_SHARE, WEAK_SHARE = 0.6, 0.2
# Weight of each neighbour in the same container when smoothing a block's features.
SMOOTHING = 0.1
MAX_LINK_DENSITY = 0.7
# Score multiplier for paths inside ``<article>`` or ``<main>``, applied again for paths inside the
# headline's container. It lets a short article outscore long unmarked comments.
LANDMARK_WEIGHT = 5.0

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav noscript object search
    select svg template video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adslot advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply respond
    responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
# Keywords that identify an article. A header inside an article is not boilerplate.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# A class starting with one of these words describes the element's state or topic, not its role.
_MODIFIER_WORDS = frozenset("category has is no tag with".split())
# Tags that structure prose rather than page layout.
_PROSE_TAGS = HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
_ARTICLE_PARTS = _PROSE_TAGS | frozenset(
    "article caption figcaption section summary td th".split()
)
_LANDMARKS = ("article", "main")
_PUNCTUATION = ".,;:!?。，、！？،।"

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LINK = re.compile("href", re.IGNORECASE)
_HOME_LINK = re.compile(
    r"""href\s*=\s*["']?(?:\w+://[^/"'\s]+/?|/)(?:["'\s]|$)""", re.IGNORECASE
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _AttributeInfo(NamedTuple):
    """The path label and role hints parsed from a tag's attributes."""

    label: str
    furniture_words: frozenset[str]
    names_article: bool


@dataclass(slots=True)
class _TextNode:
    """A non-boilerplate text block and its enclosing block element."""

    position: int
    text: str
    element: Element
    path: int
    length: int
    n_marks: int
    in_landmark: bool

    @property
    def container(self) -> Element:
        return self.element.parent or self.element

    @property
    def is_link_list(self) -> bool:
        mostly_links = self.length < (1 - MAX_LINK_DENSITY) * len(self.text)
        return mostly_links and not self.n_marks and self.element.tag not in HEADINGS


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` (the article's blocks in page order, one per line) and its length ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages produce an empty string. Malformed, deeply nested and very long
    pages are parsed in full. Paths that tie for the best score are all treated as content. Each row
    is processed independently, including duplicates.
    """
    configure_session(pages.sparkSession)
    text = apply_in_batches(_extract_text_batch, sanitize_text(html_col), "string")
    return with_struct_fields(pages, struct(text.alias("text"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_text(markup: str) -> str:
    """Extract the main text from a single HTML page."""
    page = ParsedPage(markup.lstrip("\ufeff"))
    nodes = _build_text_nodes(page)
    scores = _score_paths(nodes)
    best_score = max(scores.values(), default=0)
    if best_score == 0:
        return ""
    top_nodes = [
        node for node in nodes if scores[node.path] >= STRONG_SHARE * best_score
    ]
    in_region = _build_region_mask(
        [node for node in top_nodes if node.element.article] or top_nodes, page
    )

    def is_content(node: _TextNode) -> bool:
        is_prose = node.element.tag in _ARTICLE_PARTS or node.n_marks
        is_candidate = is_prose or scores[node.path] >= WEAK_SHARE * best_score
        return in_region[node.position] and is_candidate and not node.is_link_list

    content = [node for node in nodes if is_content(node)]
    if content and not any(node.element.tag == "h1" for node in content):
        preceding = (node for node in nodes if node.position < content[0].position)
        content[:0] = [
            node for node in preceding if node.element.tag == "h1" and node.length
        ][-1:]
    return "\n".join(node.text for node in content)


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(markup) for markup in pages.to_pylist()], pa.string()
    )


def _build_text_nodes(page: ParsedPage) -> list[_TextNode]:
    """Assign each block a tag path and measure its text, excluding links and boilerplate.

    Each path step consists of an element's tag, its class and the level of its first heading. The
    heading level distinguishes the article's ``<div>`` from the sidebar's on pages without classes.
    """
    boilerplate = _find_boilerplate_elements(page)
    root = page.elements[0]
    paths: dict[tuple, int] = {}
    enclosing_block = {root: root}
    path_ids = {root: 0}
    links = set()
    in_landmark = set()
    headings = {
        elem.parent: elem.tag
        for elem in reversed(page.elements)
        if elem.tag in HEADINGS
    }
    for element in page.elements[1:]:
        parent = element.parent
        if element.tag in BLOCK_TAGS:
            label = (
                element.tag,
                _get_attribute_info(element.attributes).label,
                headings.get(element),
            )
            step = path_ids[enclosing_block[parent]], label
            enclosing_block[element], path_ids[element] = element, paths.setdefault(
                step, len(paths) + 1
            )
        else:
            enclosing_block[element] = enclosing_block[parent]
        if parent in in_landmark or element.tag in _LANDMARKS:
            in_landmark.add(element)
        # A headline may link to its own article, but one linking to the home page is the site name.
        link_pattern = _HOME_LINK if enclosing_block[element].tag == "h1" else _LINK
        if parent in links or (
            element.tag == "a" and link_pattern.search(element.attributes)
        ):
            links.add(element)

    nodes = []
    for position, block in enumerate(page.blocks):
        parts = [
            (text, element) for text, element in block if element not in boilerplate
        ]
        if text := " ".join("".join(part for part, _ in parts).split()):
            non_link_text = "".join(
                part for part, element in parts if element not in links
            ).strip()
            element, n_punct = enclosing_block[parts[0][1]], sum(
                map(non_link_text.count, _PUNCTUATION)
            )
            features = (
                min(len(non_link_text), len(text)),
                n_punct,
                element in in_landmark,
            )
            nodes.append(
                _TextNode(position, text, element, path_ids[element], *features)
            )
    return nodes


def _score_paths(nodes: list[_TextNode]) -> dict[int, float]:
    """Score each path by aggregating, smoothing and combining its features."""
    if not nodes:
        return {}
    paths, path_idx, n_nodes = np.unique(
        [node.path for node in nodes], return_inverse=True, return_counts=True
    )
    containers = set(zip(path_idx.tolist(), (node.container for node in nodes)))
    n_containers = np.bincount([path for path, _ in containers])
    length = np.bincount(path_idx, [node.length for node in nodes])
    n_punct = np.bincount(path_idx, [node.n_marks for node in nodes]) + 1
    features = np.stack(
        [length, n_punct, length / n_containers, n_punct / n_containers], axis=1
    )[path_idx]

    are_siblings = [[a.container is b.container] for a, b in zip(nodes, nodes[1:])]
    deltas = SMOOTHING * np.diff(features, axis=0) * np.reshape(are_siblings, (-1, 1))
    features[:-1] += deltas
    features[1:] -= deltas
    smoothed = np.zeros((len(paths), features.shape[1]))
    np.add.at(smoothed, path_idx, features)
    base_scores = (smoothed / n_nodes[:, None]).prod(axis=1) ** (1 / features.shape[1])
    mean_signals = np.bincount(path_idx, _count_article_signals(nodes)) / n_nodes
    return dict(
        zip(paths.tolist(), (base_scores * LANDMARK_WEIGHT**mean_signals).tolist())
    )


def _count_article_signals(nodes: list[_TextNode]) -> list[int]:
    """Count each block's article signals: being in a landmark, and in the headline's region."""
    headlines = (node for node in nodes if node.element.tag == "h1" and node.length)
    headline = max(
        headlines, key=lambda node: (node.in_landmark, node.length), default=None
    )
    region = headline and _find_enclosing_region([headline])
    span = range(region.first, region.end) if region else ()
    return [
        (node.in_landmark + (node.position in span)) * (node is not headline)
        for node in nodes
    ]


def _build_region_mask(nodes: list[_TextNode], page: ParsedPage) -> np.ndarray:
    """Return a boolean mask of the blocks inside the enclosing region of any node's path."""
    nodes_by_path = defaultdict(list)
    mask = np.zeros(len(page.blocks), bool)
    for node in nodes:
        nodes_by_path[node.path].append(node)
    for path_nodes in nodes_by_path.values():
        if not (mask[path_nodes[0].position] and mask[path_nodes[-1].position]):
            region = _find_enclosing_region(path_nodes)
            mask[region.first : region.end] = True
    return mask


def _find_enclosing_region(nodes: list[_TextNode]) -> Element:
    """Return the ``<article>``, or else the smallest layout element, enclosing a path's blocks."""
    region = nodes[0].element
    while region.parent and (
        region.end <= nodes[-1].position or region.tag in _PROSE_TAGS
    ):
        region = region.parent
    return region.article or region


def _find_boilerplate_elements(page: ParsedPage) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    Some sites wrap everything in a form or ``class="sidebar-layout"``, or leave a header unclosed.
    Markers are therefore ignored on elements that contain ``<main>``, or that contain both the
    headline and most of the text.
    """
    offsets = [
        0,
        *accumulate(sum(len(text) for text, _ in block) for block in page.blocks),
    ]
    ancestors = {
        tag: _find_elements_and_ancestors(page, tag)
        for tag in ("main", "article", "h1")
    }
    boilerplate, in_article = set(), set()
    for element in page.elements[1:]:
        tag, (_, words, has_article_word) = element.tag, _get_attribute_info(
            element.attributes
        )
        if tag in ("html", "body"):
            continue
        if tag in _LANDMARKS or has_article_word or element.parent in in_article:
            in_article.add(element)
        markers = words | {tag} if tag in _BOILERPLATE_TAGS else words
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif markers and element not in ancestors["main"]:
            has_most_text = (
                2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
            )
            is_header = markers == {"header"}
            is_wrapper = has_most_text and (
                element in ancestors["article"] or not is_header
            )
            if not (
                element in ancestors["h1"]
                and is_wrapper
                or is_header
                and element in in_article
            ):
                boilerplate.add(element)
    return boilerplate


def _find_elements_and_ancestors(page: ParsedPage, tag: str) -> set[Element]:
    """Return the elements with the given tag and all their ancestors."""
    found = set()
    for element in page.elements:
        if element.tag == tag:
            while element and element not in found:
                found.add(element)
                element = element.parent
    return found


def _get_attribute_info(attributes: str) -> _AttributeInfo:
    return (
        _parse_attributes(attributes)
        if len(attributes) > 200
        else _parse_attributes_cached(attributes)
    )


def _parse_attributes(attributes: str) -> _AttributeInfo:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    role_words = set()
    for name in names:
        words = [word.lower() for word in _WORD.findall(name)]
        if words and words[0] not in _MODIFIER_WORDS:
            role_words.update(words)
    markers = role_words & _BOILERPLATE_WORDS
    if "hidden" in values or _HIDING_STYLE.search(values.get("style", "")):
        markers.add("hidden")
    label = " ".join(_WORD.findall(values.get("class") or values.get("id", "")))
    return _AttributeInfo(label, frozenset(markers), bool(role_words & _ARTICLE_WORDS))


_parse_attributes_cached = lru_cache(4096)(_parse_attributes)
