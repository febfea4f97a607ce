"""Hashed word shingle sets and an inverted index of the shingles shared between documents.

The index hash-partitions all shingles in the corpus into buckets, packed to under five bytes each. The output
is much smaller: shingles unique to one document are dropped, and shingles that occur in exactly the same
documents are aggregated into one *cell*.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from xxhash import xxh3_128_digest

from caseflow.functions.sql import literal, named_columns
from caseflow.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    as_binary,
    from_binary,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    hash_integers,
    hash_texts,
)
from caseflow.llm.tasks import map_groups, map_texts
from caseflow.llm.text_sql import uniform

# Approximate maximum number of shingles per index bucket. Each bucket is sorted in memory.
BUCKET_SHINGLES = 1_000_000

# A shingle is a hot key, too common for one bucket, if it reaches this count in a sample. The sample is sized so
# that a shingle filling an eighth of a bucket has this expected count. The hot key list is broadcast, so its size
# is capped. Neither setting affects results.
_MIN_COMMON_SAMPLE_COUNT = 16
_MAX_COMMON_SHINGLES = 2_000_000


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the count per text.

    A shingle is ``width`` consecutive words, with ASCII letters lowercased. A text with fewer words yields one
    shingle, and a text without words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Pad with zeros between texts so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[
        np.arange(len(words.codes)) + lengths_to_sequence_ids(words.counts) * width
    ] = hash_texts(words.vocabulary)[words.codes]
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift - width]
    hashes = hash_integers(hashes)

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = np.concatenate(
        [
            hashes[:0],
            *(np.sort(hashes[start : start + n]) for start, n in zip(starts, counts)),
        ]
    )
    offsets = lengths_to_offsets(counts)
    is_first = _run_start_mask(sorted_hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return sorted_hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def set_summaries(documents: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size`` and a 128-bit ``digest`` of its shingle set."""

    def summarize(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, sizes = shingle_sets(batch["text"], width)
        digests = map(xxh3_128_digest, as_binary(hashes, sizes).to_pylist())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
            }
        )

    return map_texts(documents, summarize, "doc_id long, size long, digest binary")


def serialize_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id`` and its ``shingles`` as binary-encoded hashes."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": as_binary(*shingle_sets(batch["text"], width)),
            }
        )

    return map_texts(documents, encode, "doc_id long, shingles binary")


class _CommonShingles(NamedTuple):
    """Sorted high-frequency shingles, with cells and document frequencies (``holders``) estimated from a sample."""

    shingle: np.ndarray
    cell: np.ndarray
    holders: np.ndarray


def _find_common_shingles(
    documents: DataFrame, width: int, shingles_per_bucket: float
) -> _CommonShingles:
    def explode(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, sizes = shingle_sets(batch["text"], width)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(lengths_to_sequence_ids(sizes)),
                "shingle": hashes.view(np.int64),
            }
        )

    sample_fraction = min(8 * _MIN_COMMON_SAMPLE_COUNT / shingles_per_bucket, 1.0)
    sample = documents.filter(f"{uniform('doc_id')} < {literal(sample_fraction)}")
    shingle_counts = (
        map_texts(sample, explode, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(*named_columns(cell="bit_xor(xxhash64(doc_id))", seen="count(*)"))
        .filter(f"seen >= {_MIN_COMMON_SAMPLE_COUNT}")
    )
    top_shingles = (
        shingle_counts.orderBy(desc("seen"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    shingle, cell, sample_count = (column.to_numpy() for column in top_shingles.columns)
    return _CommonShingles(
        shingle, cell, (sample_count / sample_fraction).astype(np.int64)
    )


def _build_postings(
    batch: pa.RecordBatch, width: int, buckets: int, common: Broadcast
) -> pa.RecordBatch:
    """Build one row per bucket with its shingle keys and their delta-encoded document ids.

    A key is the low 32 bits of the hash. To avoid skew, high-frequency shingles are instead distributed by
    document across negative bucket ids, keyed by their index in ``common``.
    """
    hashes, sizes = shingle_sets(batch["text"], width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
    bucket = (hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32
    keys = hashes.astype(np.uint32)
    if len(common_hashes := common.value.shingle):
        indices = np.searchsorted(common_hashes, hashes.view(np.int64)).clip(
            max=len(common_hashes) - 1
        )
        is_common = common_hashes[indices] == hashes.view(np.int64)
        keys[is_common] = indices[is_common]
        bucket[is_common] = ~(
            hash_integers(doc_ids[is_common]) % np.uint64(buckets)
        ).astype(np.int64)
    order = np.argsort(bucket.astype(np.min_scalar_type(-buckets)), kind="stable")
    bucket = bucket.astype(np.int32)[order]
    doc_ids = doc_ids[order]
    bucket_starts = np.flatnonzero(_run_start_mask(bucket))
    deltas = np.diff(doc_ids, prepend=0)
    lengths = np.diff(bucket_starts, append=len(bucket))
    deltas[bucket_starts] = doc_ids[bucket_starts]
    return pa.record_batch(
        {
            "bucket": bucket[bucket_starts],
            "keys": as_binary(keys[order], lengths),
            "steps": as_binary(deltas, lengths),
        }
    )


def _aggregate_bucket_cells(postings: pa.Table, common: Broadcast) -> pa.Table:
    keys, lengths = from_binary(postings["keys"], np.uint32)
    prefix_sums = lengths_to_offsets(from_binary(postings["steps"], np.int64)[0])
    doc_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    if postings["bucket"][0].as_py() < 0:
        cells = common.value.cell[keys]
        doc_frequencies = common.value.holders[keys]
    else:
        sorted_entries = np.sort(
            keys.astype(np.uint64) << np.uint64(32)
            | np.arange(len(keys), dtype=np.uint64)
        )
        counts = np.diff(
            np.flatnonzero(_run_start_mask(sorted_entries >> np.uint64(32))),
            append=len(keys),
        )
        doc_ids = doc_ids[
            sorted_entries[np.repeat(counts > 1, counts)].astype(np.uint32)
        ]
        counts = counts[counts > 1]
        cells = np.repeat(
            np.diff(
                lengths_to_offsets(hash_integers(doc_ids).view(np.int64))[
                    lengths_to_offsets(counts)
                ]
            ),
            counts,
        )
        doc_frequencies = np.repeat(counts, counts)
    doc_cells = pa.table({"doc_id": doc_ids, "cell": cells, "holders": doc_frequencies})
    cell_counts = doc_cells.group_by(
        doc_cells.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return cell_counts.rename_columns({"count_all": "shingles"})


def shared_cells(documents: DataFrame, width: int, total_shingles: int) -> DataFrame:
    """Count the ``shingles`` per ``doc_id`` and ``cell``, with the cell's document frequency as ``holders``.

    A shingle has the same cell and document frequency in every document. Both are estimates for high-frequency
    shingles. In the rare case of a key collision, the colliding shingles are treated as one.
    """
    spark = documents.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(total_shingles // BUCKET_SHINGLES + 1, 4 * num_partitions)
    common = spark.sparkContext.broadcast(
        _find_common_shingles(documents, width, max(total_shingles / num_buckets, 1))
    )
    postings = map_texts(
        documents,
        partial(_build_postings, width=width, buckets=num_buckets, common=common),
        "bucket int, keys binary, steps binary",
    )
    cells = map_groups(
        postings.repartitionById(num_partitions, "bucket"),
        ["bucket"],
        partial(_aggregate_bucket_cells, common=common),
        "doc_id long, cell long, holders long, shingles long",
    )
    return cells.groupBy("doc_id", "cell", "holders").agg(
        *named_columns(shingles="sum(shingles)")
    )
