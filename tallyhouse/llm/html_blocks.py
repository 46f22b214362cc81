"""Flatten a web page into text blocks with features that distinguish main content from boilerplate.

This module only extracts features; it does not classify blocks. Plain words are words outside links, and a ``share``
is a fraction of the page's plain words.
"""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from statistics import fmean

import pyarrow as pa

BLOCK_METRICS = (
    "words",
    "link_density",
    # The block's own tag type: heading rank (3 for h1, 2 for h2, 1 for h3-h6), or a paragraph, list item or similar.
    "heading",
    "running_text",
    # Combined share of the blocks directly inside the same container.
    "share",
    # Share, link density and heading rank of the block's group: the smallest enclosing container with multiple blocks.
    "group_share",
    "group_link_density",
    "group_heading",
    # Highest depth-weighted plain word count of any enclosing container, relative to the page maximum.
    "concentration",
    # Number of groups between the block and that container.
    "remoteness",
    # Whether the block is in an article element.
    "in_article",
    # 1 inside a prominent article element (by heading rank and share), -1 outside it, and 0 if the page has none.
    "article",
    # Lowest main-text rate among the names of the enclosing elements, learned from the labelled pages. Names that
    # cover most of a page or a whole article are not discriminative and are ignored.
    "name_rate",
)
BLOCKS_SCHEMA = f"array<struct<text string, {', '.join(f'{name} double' for name in BLOCK_METRICS)}>>"
NAME_USES_SCHEMA = "array<struct<text string, name string, weight double>>"

# HTML tags grouped by layout role. All other tags are inline and don't split a block.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_RUNNING_TEXT_TAGS = set(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption".split()
)
_CONTAINER_TAGS = set(
    "body main article section div td center header footer nav aside menu form fieldset dialog details summary "
    "address hgroup".split()
)
_SEMANTIC_TAGS = _CONTAINER_TAGS - {
    "body",
    "main",
    "article",
    "section",
    "div",
    "td",
    "center",
}
_NON_RENDERED_TAGS = set(
    "title script style template noscript svg iframe object canvas video audio select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {"li", "dt", "dd", "tr", "td", "th"}

_HEADING_RANKS = dict.fromkeys(_HEADING_TAGS, 1) | {"h1": 3, "h2": 2}
_GROUP_BLOCKS = 2
# Decay factors for adding a container's depth-weighted word count to its parent. Groups decay faster than wrappers.
_GROUP_FADE, _WRAPPER_FADE = 0.35, 0.7

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class _Element:
    """A block-level element, with ``names`` taken from its tag, id, class and role, and aggregates over its subtree."""

    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    unshown: bool = False
    container: "_Element | None" = None
    article: "_Element | None" = None
    blocks: int = 0
    words: int = 0
    plain_words: float = 0
    close_words: float = 0
    heading: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


class _BlockParser(HTMLParser):
    """Parser that collects a page's ``blocks`` and ``elements`` (parents first), tolerating unbalanced tags."""

    def __init__(self) -> None:
        super().__init__()
        self._current = _Element("body", None)
        self._current.container = self._current
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        attr_map = dict(attributes)
        is_hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
        )
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
        elif _is_block(tag) or is_hidden or self._current.unshown:
            self._enter(tag, attr_map, is_hidden)
        elif tag == "a":
            self._in_link = "href" in attr_map

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if _is_block(tag):
            self._end_block()
        while self._open[tag] and self._leave() != tag:
            continue

    def handle_data(self, data: str) -> None:
        if not self._current.unshown:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        # HTMLParser would emit a truncated tag or comment at the end of the page as text.
        if not self.rawdata.startswith("<"):
            super().close()
        while self._current.unshown:
            self._leave()
        self._end_block()

    def _enter(
        self, tag: str, attr_map: dict[str, str | None], is_hidden: bool
    ) -> None:
        if _is_block(tag):
            self._end_block()
            if self._current.tag in ("p", "title") or (
                tag == self._current.tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._leave()
        attr_text = (
            " ".join(attr_map.get(name) or "" for name in ("id", "class", "role"))
            if attr_map
            else ""
        )
        names = set(map(str.lower, _NAME_WORD_PATTERN.findall(attr_text)))
        parent = self._current
        if tag in _SEMANTIC_TAGS:
            names.add(f"<article><{tag}>" if parent.article else f"<{tag}>")
        self._current = _Element(
            tag, parent, frozenset(names), is_hidden or parent.unshown
        )
        self._current.article = self._current if tag == "article" else parent.article
        self._current.container = (
            self._current if tag in _CONTAINER_TAGS else parent.container
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        self._end_block()
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        self._in_link &= closed_element.tag not in _CONTAINER_TAGS
        return closed_element.tag

    def _end_block(self) -> None:
        if self._current.unshown or not self._pieces:
            return
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.blocks.append(
                _Block(
                    text, len(words), min(self._linked / len(text), 1.0), self._current
                )
            )
        self._pieces, self._linked = [], 0


def _is_block(tag: str) -> bool:
    return tag in _RUNNING_TEXT_TAGS or tag in _CONTAINER_TAGS or tag in _HEADING_TAGS


def _parse_html(html: str) -> _BlockParser:
    page = _BlockParser()
    # HTMLParser raises an error on unknown marked sections, whereas browsers treat them as comments.
    page.feed(html.replace("<![", "<!-["))
    page.close()
    for block in page.blocks:
        heading_rank = (
            _HEADING_RANKS.get(block.element.tag, 0) if block.plain_words else 0
        )
        _add(
            block.element,
            1,
            block.words,
            block.plain_words,
            block.plain_words,
            heading_rank,
        )
    for element in reversed(page.elements[1:]):
        decay = (
            _GROUP_FADE
            if element.blocks >= _GROUP_BLOCKS and element.tag != "section"
            else _WRAPPER_FADE
        )
        weighted_words = element.close_words * (
            decay if element.container is element else 1
        )
        heading_rank = element.heading if _is_heading_wrapper(element) else 0
        _add(
            element.parent,
            element.blocks,
            element.words,
            element.plain_words,
            weighted_words,
            heading_rank,
        )
    return page


def _is_heading_wrapper(element: _Element) -> bool:
    """Return whether the element wraps at most a heading and a lead, so its heading also applies to what follows."""
    has_own_outline = element.tag in ("article", "section") or (
        element.tag in _SEMANTIC_TAGS and not element.article
    )
    return element.blocks <= _GROUP_BLOCKS and not has_own_outline


def _add(
    element: _Element,
    blocks: int,
    words: int,
    plain_words: float,
    weighted_words: float,
    heading_rank: int,
) -> None:
    element.blocks += blocks
    element.words += words
    element.plain_words += plain_words
    element.close_words += weighted_words
    element.heading = max(element.heading, heading_rank)


def extract_blocks(
    html: str, name_rates: Mapping[str, float] | None = None
) -> list[tuple]:
    """Return the text and ``BLOCK_METRICS`` of each visible block, in page order. Unknown names default to rate 1."""
    page, rates = _parse_html(html), name_rates or {}
    total_plain_words = page.elements[0].plain_words or 1
    max_weighted_words = max(element.close_words for element in page.elements) or 1

    def compute_share(words: float, total: float = total_plain_words) -> float:
        """Return the ratio rounded to one decimal, so a decision tree can't overfit to individual labelled pages."""
        return round(words / total, 1)

    # Each element inherits its parent's context features, unless it is a group, is denser or has a lower name rate.
    context: dict[_Element | None, tuple] = {None: ((0, 0, 0), 0, 0, 1)}
    for element in page.elements:
        group_features, concentration, distance, name_rate = context[element.parent]
        if element.container is element and element.blocks >= _GROUP_BLOCKS:
            link_density = compute_share(
                element.words - element.plain_words, element.words
            )
            group_features = (
                compute_share(element.plain_words),
                link_density,
                element.heading,
            )
            distance += element.tag != "section"
        known_rates = [rates[name] for name in element.names if name in rates]
        if (
            known_rates
            and element.tag != "article"
            and 2 * element.plain_words < total_plain_words
        ):
            name_rate = min(name_rate, round(fmean(known_rates), 1))
        if (
            element_concentration := compute_share(
                element.close_words, max_weighted_words
            )
        ) >= concentration:
            concentration, distance = element_concentration, 0
        context[element] = group_features, concentration, distance, name_rate

    direct_word_counts: Counter[_Element] = Counter()
    for block in page.blocks:
        direct_word_counts[block.element.container] += block.plain_words
    article_scores = {
        element: element.heading + 4 * compute_share(element.plain_words)
        for element in page.elements
        if element.tag == "article"
    }
    prominence_threshold = max(
        max(article_scores.values(), default=0) - 1, _HEADING_RANKS["h1"]
    )
    outside_article_value = -any(
        score >= prominence_threshold for score in article_scores.values()
    )

    def compute_features(block: _Block) -> tuple:
        element, (group_features, *density_features, name_rate) = (
            block.element,
            context[block.element],
        )
        tag_features = _HEADING_RANKS.get(element.tag, 0), float(
            element.tag in _RUNNING_TEXT_TAGS or element.tag == "td"
        )
        is_prominent = article_scores.get(element.article, 0) >= prominence_threshold
        article_features = float(bool(element.article)), (
            1 if is_prominent else outside_article_value
        )
        block_fields = block.text, block.words, block.link_density, *tag_features
        return (
            *block_fields,
            compute_share(direct_word_counts[element.container]),
            *group_features,
            *density_features,
            *article_features,
            name_rate,
        )

    return list(map(compute_features, page.blocks))


def flatten_pages(name_rates: Mapping[str, float], pages: pa.Array) -> pa.Array:
    """Extract the blocks of each page into an array matching ``BLOCKS_SCHEMA``."""
    block_type = pa.struct(
        [("text", pa.string()), *[(name, pa.float64()) for name in BLOCK_METRICS]]
    )
    return pa.array(
        [extract_blocks(html, name_rates) for html in pages.to_pylist()],
        pa.list_(block_type),
    )


def name_uses(pages: pa.Array) -> pa.Array:
    """Pair each page's blocks with the names of their enclosing elements, matching ``NAME_USES_SCHEMA``.

    Names that cover most of a page get a low weight.
    """

    def collect_name_uses(page: _BlockParser) -> list[tuple[str, str, float]]:
        enclosing_names: dict[_Element | None, list] = {None: []}
        for element in page.elements:
            weight = (1 - element.words / max(page.elements[0].words, 1)) / max(
                element.blocks, 1
            )
            enclosing_names[element] = enclosing_names[element.parent] + [
                (name, weight) for name in element.names
            ]
        return [
            (block.text, *name_use)
            for block in page.blocks
            for name_use in enclosing_names[block.element]
        ]

    name_use_type = pa.struct(
        [("text", pa.string()), ("name", pa.string()), ("weight", pa.float64())]
    )
    return pa.array(
        [collect_name_uses(_parse_html(html)) for html in pages.to_pylist()],
        pa.list_(name_use_type),
    )
