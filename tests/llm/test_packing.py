"""Tests for sequence packing: lossless round trips, low padding and balanced costs."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caseflow.llm import queries
from caseflow.llm.packing import PackingConfig, balance_pieces, pack_documents
from caseflow.llm.tokenizing import Encoder
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ÉTÉ é \u0301x 😀 ΣΑΣ a b\x1c\x00 12,5 <|endoftext|>!",
    "x" * 5_000,
    "  's\r\n'LL",
]


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("vocabulary", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary):
    encoder = Encoder((TOKENIZER_DIR / vocabulary).read_text(encoding="utf-8"))
    expected = reference_token_ids(EDGE_CASE_TEXTS, vocabulary)
    for batch_size in (1, len(EDGE_CASE_TEXTS), len(EDGE_CASE_TEXTS)):
        token_ids, token_counts = encoder.encode(
            pa.array(EDGE_CASE_TEXTS[:batch_size], pa.string())
        )
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
        ] == expected[:batch_size]


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    config = PackingConfig(capacity=100, break_even=64)
    rng = random.Random(0)
    lengths = sorted(
        (rng.choice([51, rng.randint(1, 100)]) for _ in range(400)), reverse=True
    )
    loads = [(0.0, 0)] * -(-sum(lengths) // 100)
    for length, sequence_id, offset in zip(lengths, *balance_pieces(lengths, config)):
        if not (candidates := [load for load in loads if load[1] + length <= 100]):
            loads.append((0.0, 0))
        assert (
            loads[sequence_id] == min(candidates, default=(0.0, 0))
            and offset == loads[sequence_id][1]
        )
        loads[sequence_id] = (
            loads[sequence_id][0] + config.cost(length),
            offset + length,
        )


def test_packing_round_trips_every_token_exactly_once(strained_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 9_000),
        *(prose(n, n % 40) for n in range(200)),
    ]
    config = PackingConfig(96, hand_pieces=150)
    df = documents(strained_spark, texts)
    sequences = pack_documents(
        df.union(df.where("doc_id = 3")), queries.tokenizer_path(), config
    ).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    piece_counts = Counter()
    for row in sequences:
        *parts, padding = np.split(
            np.frombuffer(row.ids, "<u4"),
            np.cumsum([piece.length for piece in row.pieces]),
        )
        piece_counts.update(
            (piece.doc_id, piece.start, *part) for piece, part in zip(row.pieces, parts)
        )
        assert padding.tolist() == [0] * (
            0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        )
    tokens_by_doc = [[*token_ids, 2] for token_ids in reference_token_ids(texts)]
    assert piece_counts == Counter(
        (n, start, *tokens_by_doc[n][start : start + 96])
        for n in [*range(len(tokens_by_doc)), 3]
        for start in range(0, len(tokens_by_doc[n]), 96)
    )
    assert pack_documents(df.limit(0), queries.tokenizer_path(), config).isEmpty()


def test_sample_data_packs_densely_and_deterministically(spark, data_dir):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest_df = queries.packed_pieces(spark, data_dir)
    texts = dict(documents_df.select("doc_id", "text").collect())
    assert_same_rows(queries.piece_manifest(documents_df.repartition(3)), manifest_df)
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in zip(texts, reference_token_ids(list(texts.values())))
    }
    pieces = manifest_df.toPandas().sort_values("offset")
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces.itertuples():
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    lengths_by_sequence = pieces.groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() - pieces.length == pieces.offset).all()
    assert (
        lengths_by_sequence.sum().max() == 4_096
        and lengths_by_sequence.sum().mean() > 0.99 * 4_096
    )
