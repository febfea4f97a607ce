"""Parse HTML pages into text blocks and build a feature vector for each block.

Like a browser, the parser tolerates unclosed and unmatched tags. It runs in linear time.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseflow.llm.arrays import TokenizedTexts, lengths_to_sequence_ids, hash_texts

# HTML tags grouped by rendering behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table td th
    tr ul""".split()
)

# Maps a start tag to the open elements it implicitly closes.
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright crumbs dialog discussion disqus foot footer gdpr header
    legal login masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo rail
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe tags toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post prose story".split())

# Bit flags recording which of these tags appear on the path from the root to a block.
_PATH_BITS = {
    name: 1 << bit
    for bit, name in enumerate(
        "a article aside blockquote figure footer form h1 h2 h3 h4 header label li main nav p pre td .content".split()
    )
}
_PATH_BITS |= {"h5": _PATH_BITS["h4"], "h6": _PATH_BITS["h4"], "th": _PATH_BITS["td"]}
_PATH_BITS |= {"dd": _PATH_BITS["li"], "dt": _PATH_BITS["li"]}
_PATH_MASKS = np.unique(list(_PATH_BITS.values()))

WORD_BUCKETS = 96

# Explicit boilerplate markup is the strongest signal, so scale that feature up relative to the others.
_BOILERPLATE_SCALE = 4

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already outside the Unicode range, because
    thousands of digits would exceed the ``int`` conversion limit.
    """
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=1024)
def _classify_attributes(attributes: str) -> tuple[bool, bool, bool]:
    """Return ``(is_boilerplate, is_content, is_hidden)`` for an element's attribute string."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    words = {
        word.lower()
        for name in ("class", "id", "role")
        for word in _NAME_WORD.findall(values.get(name, ""))
    }
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return bool(words & BOILERPLATE_WORDS), bool(words & CONTENT_WORDS), is_hidden


class _Element:
    """A DOM node. ``prose`` is the number of non-link characters in its subtree."""

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.is_named_furniture, is_content, is_hidden = _classify_attributes(
            attributes
        )
        self.tag, self.parent = tag, parent or self
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.path = _PATH_BITS.get(tag, 0) | (parent.path if parent else 0)
        if is_content and not self.is_named_furniture and tag not in ("html", "body"):
            self.path |= _PATH_BITS[".content"]
        self.is_unseen = (
            is_hidden or tag in _IGNORED_TAGS or bool(parent and parent.is_unseen)
        )
        self.in_furniture = False
        self.has_title = tag in ("h1", "main")
        self.prose = 0


class _BlockParser:
    """Parses a page into ``leaves``: each block's text, the element with its longest text run, and its link density."""

    def __init__(self, page: str):
        self.elements = [_Element("html", "", None)]
        self.leaves = []
        self._top = self.elements[0]
        self._open = Counter()
        self._runs = []
        offset = 0
        for markup in _MARKUP.finditer(page):
            self._text(page[offset : markup.start()])
            offset = markup.end()
            if tag := markup["tag"]:
                self._tag(tag.lower(), markup["attributes"], bool(markup["end"]))
        self._text(page[offset:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._top.is_unseen:
            self._runs.append((_decode_entities(text), self._top))

    def _tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                not is_end_tag
                and tag != "br"
                and self._top.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            ):
                self._close(self._top.block.tag)
        if is_end_tag:
            self._close(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _IGNORED_TAGS and attributes.endswith("/")
        ):
            self._top = _Element(tag, attributes, self._top)
            self._open[tag] += 1
            self.elements.append(self._top)

    def _close(self, tag: str) -> None:
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            self._open[self._top.tag] -= 1
            self._top = self._top.parent

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        raw_text = "".join(text for text, _ in runs)
        if text := " ".join(raw_text.split()):
            link_chars = sum(
                len(text) for text, element in runs if element.path & _PATH_BITS["a"]
            )
            self.leaves.append(
                (
                    text,
                    max(runs, key=lambda run: len(run[0].strip()))[1],
                    min(link_chars / len(text), 1),
                )
            )


class Block(NamedTuple):
    """A text block with its tag path bitmask and features describing its context in the page."""

    text: str
    path: int
    in_furniture: bool
    link_share: float
    size: float
    ends_sentence: bool
    container_share: float
    in_fullest_container: bool
    starts_container: bool
    is_beside_title: bool

    def is_in(self, tag: str) -> bool:
        """Return whether ``tag`` is on the block's tag path."""
        return bool(self.path & _PATH_BITS[tag])


FEATURES = len(_PATH_MASKS) + len(Block._fields[2:]) + WORD_BUCKETS


def read_blocks(page: str | None) -> list[Block]:
    """Return a page's visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser((page or "").removeprefix("\N{BYTE ORDER MARK}"))
    chars_by_container = Counter()
    for text, element, link_density in parser.leaves:
        element.prose += len(text) * (1 - link_density)
        chars_by_container[element.block.parent] += len(text) * (1 - link_density)
    root, *descendants = parser.elements
    for element in reversed(descendants):
        element.parent.prose += element.prose
        element.parent.has_title |= element.has_title
    for element in descendants:
        # Some sites wrap the entire article in a form or a class such as 'has-sidebar', which is not boilerplate.
        is_wrapper = (
            element.tag in ("html", "body", "main")
            or element.has_title
            and 3 * element.prose > root.prose
        )
        has_boilerplate_hint = (
            element.is_named_furniture or element.tag in BOILERPLATE_TAGS
        )
        is_always_boilerplate = (
            element.tag in BOILERPLATE_TAGS and element.tag != "form"
        )
        element.in_furniture = (
            element.parent.in_furniture
            or is_always_boilerplate
            or has_boilerplate_hint
            and not is_wrapper
        )

    blocks = []
    previous_container = None
    max_chars = max(chars_by_container.values(), default=0)
    for text, element, link_density in parser.leaves:
        container = element.block.parent
        blocks.append(
            Block(
                text,
                element.path,
                element.in_furniture,
                link_density,
                size=min(math.log(len(text)), 7) / 3 - 1,
                ends_sentence=text[-1] in ".!?",
                container_share=container.prose / (root.prose + 1),
                in_fullest_container=chars_by_container[container] == max_chars,
                starts_container=container is not previous_container,
                is_beside_title=container.has_title,
            )
        )
        previous_container = container
    return blocks


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Return a matrix with ``FEATURES`` values per block: tag path flags, numeric features and hashed words."""
    numeric_fields = np.array([block[1:] for block in blocks], np.float64).reshape(
        len(blocks), len(Block._fields) - 1
    )
    path_flags = numeric_fields[:, :1].astype(np.int64) & _PATH_MASKS > 0
    words = TokenizedTexts.of(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    buckets = (hash_texts(words.vocabulary) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    counts = np.bincount(
        lengths_to_sequence_ids(words.counts) * WORD_BUCKETS + buckets[words.codes],
        None,
        len(blocks) * WORD_BUCKETS,
    )
    term_frequencies = counts.reshape(-1, WORD_BUCKETS) / (words.counts[:, None] + 4)
    numeric_fields[:, Block._fields.index("in_furniture")] *= _BOILERPLATE_SCALE
    return np.concatenate(
        [path_flags, numeric_fields[:, 1:], term_frequencies], axis=1, dtype=np.float32
    )
