"""Main text extraction for web pages using a recurrent sequence labeller.

Each page is represented as a sequence of text blocks. A bidirectional LSTM reads a feature vector of each
block's tag path and hashed words, so every block is classified with the whole page as context. See Leonhardt
et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.functions.sql import literal, named_columns
from caseflow.llm.arrays import lengths_to_offsets
from caseflow.llm.html_blocks import FEATURES, Block, block_vectors, read_blocks
from caseflow.llm.layouts import generate_synthetic_page
from caseflow.llm.lstm import SequenceLabeller
from caseflow.llm.records import unwrap_records, wrap_records
from caseflow.llm.tasks import with_computed
from caseflow.llm.text_sql import uniform
from caseflow.schema import SEED

# A page's blocks and their labels (True for main text).
Example = tuple[list[Block], list[bool]]

_BATCH_PAGES = 32
_SYNTHETIC_WORDS = 2_000


@dataclass(frozen=True)
class ExtractorTrainingConfig:
    """Sampling limits and hyperparameters for training the labeller. The limits do not apply to extraction.

    Attributes:
        pages: Approximate number of pages to sample from the corpus.
        page_bytes: Maximum size of a sampled page, in bytes.
        page_blocks: Maximum number of blocks for a sampled page to be used as a training example.
        composed_pages: Number of synthetic pages to generate from the sampled words, using random layouts.
        width: Size of the embedding and of the hidden state in each direction.
    """

    pages: int = 200
    page_bytes: int = 200_000
    page_blocks: int = 300
    composed_pages: int = 1_600
    steps: int = 300
    width: int = 24
    seed: int = SEED


def _labels_from_markup(blocks: list[Block]) -> list[bool]:
    """Derive main text labels from ``<article>``, falling back to ``<main>``. All labels may be False."""
    content_tag = (
        "article"
        if any(block.is_in("article") and not block.in_furniture for block in blocks)
        else "main"
    )
    return [
        block.is_in(content_tag) and (block.is_in("h1") or not block.in_furniture)
        for block in blocks
    ]


def _build_examples(pages: DataFrame, config: ExtractorTrainingConfig) -> list[Example]:
    sample_key = uniform(str(config.seed), "page_id")
    sampled = pages.filter(
        f"{sample_key} < {literal(config.pages / max(pages.count(), 1))}"
    )
    sampled = sampled.filter(f"octet_length(html) <= {config.page_bytes}")
    sampled = (
        sampled.select(*named_columns(draw=sample_key, html="make_valid_utf8(html)"))
        .orderBy("draw", "html")
        .limit(config.pages)
    )
    blocks_by_page = [read_blocks(page.html) for page in sampled.collect()]
    examples = [
        (blocks, _labels_from_markup(blocks))
        for blocks in blocks_by_page
        if len(blocks) <= config.page_blocks
    ]

    rng = random.Random(config.seed)
    words = [
        word
        for block in chain(*blocks_by_page)
        for word in re.findall(r"\w+", block.text)
    ]
    words += [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(_SYNTHETIC_WORDS)
    ]
    synthetic_examples = [
        generate_synthetic_page(words, rng) for _ in range(config.composed_pages)
    ]
    return [
        (blocks, labels) for blocks, labels in examples if any(labels)
    ] + synthetic_examples


def _sample_batches(
    examples: list[Example], seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    blocks_by_page, labels = zip(*examples)
    lengths = np.array(list(map(len, blocks_by_page)))
    features = block_vectors(list(chain(*blocks_by_page)))
    labels = np.array(list(chain(*labels)))
    rows_by_page = np.split(np.arange(len(labels)), lengths_to_offsets(lengths)[1:-1])
    rng = np.random.default_rng(seed)
    while True:
        page_indices = rng.integers(len(lengths), size=_BATCH_PAGES)
        batch_rows = np.concatenate(
            [rows_by_page[page_index] for page_index in page_indices]
        )
        yield features[batch_rows], lengths[page_indices], labels[batch_rows]


def train_extractor(
    pages: DataFrame, config: ExtractorTrainingConfig = ExtractorTrainingConfig()
) -> SequenceLabeller:
    """Train a labeller on a bounded sample of rows with ``page_id`` and ``html``. No manual labels are needed.

    The training set combines sampled pages whose markup identifies the main text with synthetic pages generated
    from the sampled words. If the input is empty, only synthetic pages are used.
    """
    labeller = SequenceLabeller(FEATURES, config.width, config.seed)
    labeller.fit(
        _sample_batches(_build_examples(pages, config), config.seed), config.steps
    )
    return labeller


def _predict_main_texts(pages: pa.Array, labeller: SequenceLabeller) -> pa.Array:
    blocks_by_page = list(map(read_blocks, pages.to_pylist()))
    lengths = np.array(list(map(len, blocks_by_page)), np.int64)
    is_main = (
        labeller.predict(block_vectors(list(chain(*blocks_by_page))), lengths) > 0.5
    )
    main_blocks_by_page = map(
        compress, blocks_by_page, np.split(is_main, lengths_to_offsets(lengths)[1:-1])
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks_by_page],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Add or replace the ``text`` column with the main text blocks of the full ``html``, one per line.

    A line break element ends a block. Pages that are null, empty or have no main text produce an empty string.
    Pages are processed independently: duplicate rows are preserved, and empty input produces empty output.
    """
    extracted = with_computed(
        wrap_records(pages, html="html"),
        "text",
        lambda html: _predict_main_texts(html, labeller),
        "make_valid_utf8(html)",
        "string",
    )
    return unwrap_records(extracted, text="text")
