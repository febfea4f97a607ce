"""Pack documents into cost-balanced training sequences.

Attention stays within a document, so the cost of a piece of n tokens has a linear and a quadratic term in n.
Two full sequences can therefore differ widely in cost, and the slowest delays the training step. Pieces are
processed in descending length order, and each is assigned to the lowest-cost sequence with enough capacity.

This greedy algorithm is sequential, so pieces are first sorted by length and distributed round-robin into groups
of bounded size (the ``hand`` column). Each group gets the same length distribution and is packed by one task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.sql import named_columns
from caseflow.llm.arrays import as_binary, chunk_sequences
from caseflow.llm.records import RECORD, unwrap_records, wrap_records
from caseflow.llm.tasks import map_groups, map_texts
from caseflow.llm.tokenizing import task_encoder
from caseflow.operators.joins import LookupTable
from caseflow.operators.ordering import FINE_SEGMENT_ROWS, OrderedGroups
from caseflow.storage import files
from caseflow.storage.scratch import keeps_only_result, materialize

ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence layout and cost model settings.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: Token id appended to every document.
        pad_id: Token id used for padding.
        break_even: Piece length at which attention costs as much as all other computation, about
            twelve times the model's hidden size.
        hand_pieces: Maximum number of pieces that one task packs together.
    """

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    break_even: int = 12 * 1024
    hand_pieces: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.break_even, self.hand_pieces) < 1
            or min(self.end_id, self.pad_id) < 0
        ):
            raise InvalidSettingError(
                "sizes must be positive, and ids must not be negative"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a piece, in units of one token's linear cost."""
        return length + length * length / self.break_even


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text`` in full, append the end id, and split every ``capacity`` tokens.

    A null or empty text yields only the end id. Every row is a document, even if its ``doc_id`` is null or duplicated.
    Other columns are ignored. The tokenizer file may be on any Hadoop-compatible file system.

    Returns:
        One row per piece with ``doc_id``, ``start`` and ``length`` within the document, ``ids`` as little-endian
        unsigned 32-bit integers, and the document's token count ``doc_tokens``.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = task_encoder(tokenizer_json.value).encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), packing.end_id).astype(
            "<u4", copy=False
        )
        doc_index, start, length = chunk_sequences(counts + 1, packing.capacity)
        columns = [
            batch["doc_id"].take(doc_index),
            start,
            length,
            as_binary(ids, length),
            counts[doc_index] + 1,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "ids", "doc_tokens"]
        )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return map_texts(
        texts,
        tokenize_batch,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def balance_pieces(
    lengths: list[int], packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the sequence index and offset of each piece, given ``lengths`` in descending order.

    Starts with the lower bound on the number of sequences and adds one only when a piece fits in none of them.
    """
    num_sequences = -(-sum(lengths) // packing.capacity)
    available = [(0.0, 0, sequence) for sequence in range(num_sequences)]
    # Sequences too full for the current length, in a min-heap by tokens used. Shorter pieces may still fit.
    deferred: list[tuple[int, float, int]] = []
    sequences, offsets = [], []
    for length in lengths:
        while deferred and deferred[0][0] + length <= packing.capacity:
            used, cost, sequence = heapq.heappop(deferred)
            heapq.heappush(available, (cost, used, sequence))
        if not available:
            available.append((0.0, 0, num_sequences))
            num_sequences += 1
        cost, used, sequence = heapq.heappop(available)
        heapq.heappush(deferred, (used + length, cost + packing.cost(length), sequence))
        sequences.append(sequence)
        offsets.append(used)
    return sequences, offsets


def _pack_group(hand: pa.Table, packing: PackingConfig) -> pa.Table:
    hand = hand.sort_by("rank")
    sequences, offsets = balance_pieces(hand["length"].to_pylist(), packing)
    return pa.table(
        {
            "piece": hand["piece"],
            "hand": hand["hand"],
            "sequence": sequences,
            "offset": offsets,
        }
    )


@keeps_only_result
def place_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, and ``cost`` to the ``tokenize_into_pieces`` output.

    Only ``doc_id``, ``start`` and ``length`` are required. Other columns are passed through in a single shuffle.
    Ties in length are broken by a hash of the id, so results are deterministic. Empty input gives empty output.
    """
    sort_exprs = {
        "length": "length",
        "tie": "xxhash64(doc_id, start)",
        "piece": "monotonically_increasing_id()",
    }
    materialized = materialize(wrap_records(pieces, **sort_exprs), "pieces")
    by_length = OrderedGroups(
        materialized.select(*sort_exprs),
        [],
        ["(-length)", "tie", "piece"],
        FINE_SEGMENT_ROWS,
    )
    num_groups = by_length.row_count // packing.hand_pieces + 1
    packed = map_groups(
        by_length.numbered("rank").selectExpr(
            "piece", "length", "rank", f"rank % {num_groups} AS hand"
        ),
        ["hand"],
        partial(_pack_group, packing=packing),
        "piece long, hand long, sequence long, offset long",
    )
    packed = materialize(packed, "packed")
    sizes = OrderedGroups.computed_once(
        packed.groupBy("hand").agg(*named_columns(held="max(sequence) + 1")),
        [],
        ["hand"],
    )
    group_offsets = sizes.with_running_totals(sizes.rows, so_far="held").selectExpr(
        "hand", "so_far - held AS first"
    )
    placed = materialized.select(RECORD, "piece", "length").join(
        LookupTable(group_offsets, ["hand"]).attach(packed), "piece"
    )
    return unwrap_records(
        placed,
        sequence_id="first + sequence",
        offset="offset",
        cost=f"length + length * length / {packing.break_even}",
    )


def assemble_sequences(
    placed_pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate placed pieces into sequences. Each is padded to ``capacity`` unless its length is a power of two.

    Returns:
        One row per ``sequence_id`` with the padded ``ids``, ``n_tokens`` excluding padding, ``cost``, and the
        ordered ``pieces``, which define the attention boundaries.
    """
    pad_hex = packing.pad_id.to_bytes(ID_BYTES, "little").hex()
    padded_bytes = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {packing.capacity}) * {ID_BYTES})"
    )
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(
            *named_columns(held=sorted_pieces, n_tokens="sum(length)", cost="sum(cost)")
        )
        .selectExpr(
            "sequence_id",
            f"rpad(aggregate(held.ids, X'', (so_far, ids) -> so_far || ids), {padded_bytes}, X'{pad_hex}') AS ids",
            "n_tokens",
            "cost",
            "transform(held, it -> struct(it.doc_id AS doc_id, it.start AS start, it.length AS length)) AS pieces",
        )
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Build training sequences by chaining ``tokenize_into_pieces``, ``place_pieces`` and ``assemble_sequences``."""
    return assemble_sequences(
        place_pieces(tokenize_into_pieces(documents, tokenizer_path, packing), packing),
        packing,
    )
