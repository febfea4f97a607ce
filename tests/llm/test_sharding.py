"""Tests for the shard tree: load balancing, limited key movement and contiguous slots."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from caseflow.errors import InvalidSettingError
from caseflow.llm import queries
from caseflow.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    number_slots,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, with_conflicting_columns
from tests.made_up import make_df

KEYS = pa.array(np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 300_000))
UNEVEN_SHARDS = [Shard(f"r{n // 6}", f"k{n // 2 % 3}", n, 1 + n % 4) for n in range(17)]


def locate_shards(tree: ShardTree) -> np.ndarray:
    return tree.locate(KEYS).field("shard").to_numpy()


@pytest.mark.parametrize("count", [1, 3, 4, 15, 16, 17, 40, 41])
def test_adding_shard_rebalances_keys_only_to_new_shard(count):
    before = locate_shards(ShardTree.regular(count))
    after = locate_shards(ShardTree.regular(count + 1))
    assert set(after[before != after]) == {count}
    assert np.allclose(np.bincount(after), len(KEYS) / (count + 1), rtol=0.1)


def test_loads_are_proportional_to_weights_regardless_of_shard_order():
    weights = np.array([shard.weight for shard in UNEVEN_SHARDS])
    assignments = locate_shards(ShardTree(UNEVEN_SHARDS))
    assert np.allclose(
        np.bincount(assignments), len(KEYS) * weights / weights.sum(), rtol=0.1
    )
    assert (assignments == locate_shards(ShardTree(UNEVEN_SHARDS[::-1]))).all()


def test_keys_move_only_within_or_into_reweighted_subtrees():
    def get_key_moves(weights: dict[int, float]) -> set[tuple[int, int]]:
        reweighted_tree = ShardTree(
            [
                shard._replace(weight=weights.get(shard.number, shard.weight))
                for shard in UNEVEN_SHARDS
            ]
        )
        return {
            move
            for move in zip(
                locate_shards(ShardTree(UNEVEN_SHARDS)), locate_shards(reweighted_tree)
            )
            if move[0] != move[1]
        }

    assert get_key_moves({0: 2, 1: 1}) == {(1, 0)}
    assert max(map(max, get_key_moves({0: 3, 2: 1}))) < 6
    assert {target_shard // 6 for _, target_shard in get_key_moves({7: 9})} == {1}


def test_rejects_invalid_shard_trees():
    for shards in (
        [],
        [Shard("r", "k", 0, 0.0)],
        [Shard("r", "k", 0), Shard("r", "other", 0)],
    ):
        with pytest.raises(InvalidSettingError):
            ShardTree(shards)


def test_slots_are_contiguous_under_key_skew_and_preserved_on_write(spark, tmp_path):
    df = with_conflicting_columns(
        make_df(
            spark,
            "doc_id long, shard string",
            [(n if n % 3 else None, "old") for n in range(1_500)],
        )
    )
    slotted_df = number_slots(assign_shards(df, ShardTree.regular(5)))
    assert slotted_df.columns == [
        *df.drop("shard").columns,
        "region",
        "rack",
        "shard",
        "slot",
    ]
    result = slotted_df.toPandas()
    assert len(result) == 1_500 and result[result.doc_id.isna()].shard.nunique() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )

    write_shards(slotted_df, str(tmp_path / "shards"))
    placement_columns = ["doc_id", "region", "rack", "shard", "slot"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*placement_columns),
        slotted_df.select(*placement_columns),
    )
    assert number_slots(assign_shards(df.limit(0), ShardTree.regular(5))).isEmpty()


def test_manifest_handles_edge_case_texts(spark, tmp_path):
    texts = [None, "", "é😀", "long " * 300_000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_texts = [(text or "").encode() for text in texts]
    assert_same_rows(
        queries.shard_manifest(spark, str(tmp_path)).selectExpr(
            "doc_id", "size", "text_crc32", "grown_shard IN (shard, 40)"
        ),
        [
            (n, len(encoded) + 16, zlib.crc32(encoded), True)
            for n, encoded in enumerate(encoded_texts)
        ],
    )
