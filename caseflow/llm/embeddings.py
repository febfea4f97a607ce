"""Near-duplicate detection for embeddings using a random projection forest.

Each tree node splits its vectors by a random hyperplane, and vectors close to the hyperplane spill into
both children. Exact cosine similarity is computed within each leaf. The hyperplanes pass through the
origin and depend only on the seed, so tasks can traverse the trees independently, and the probability of
finding a pair depends only on the angle between its vectors.

Matching pairs are never materialized. Each match is counted in the first leaf that both vectors share, and
a leaf emits only the match counts and enough edges to span its connected components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.sql import named_columns
from caseflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    hash_integers,
)
from caseflow.llm.components import (
    connected_components,
    find_component_roots,
    with_component,
)
from caseflow.llm.tasks import map_groups, with_computed
from caseflow.operators.joins import LookupTable
from caseflow.schema import SEED
from caseflow.storage.scratch import keeps_only_result, materialize

# Size of the hyperplane pool shared by all nodes, so a batch is projected with a single matrix multiplication.
_PLANES = 512

# Number and dimensionality of the synthetic pairs used to estimate the recall of a single tree.
_TRIAL_PAIRS, _TRIAL_DIMENSIONS = 4_000, 32

# Earlier leaves are compared in batches of this size to bound memory usage.
_LEAVES_PER_BATCH = 1_024

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold and search parameters for the random projection forest.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to match.
        recall: Target recall for pairs exactly at the threshold. Determines the number of trees.
        leaf_rows: Target number of vectors per leaf. Determines the tree depth.
        spill: Margin around a hyperplane within which a vector spills, in standard deviations of the projections.
        max_spills: Maximum spills per path, which limits a vector to 2 ** ``max_spills`` leaves per tree.
        tile_rows: Leaves with more vectors are split into tiles that are compared pairwise. Does not affect results.
    """

    threshold: float = 0.9
    recall: float = 0.995
    leaf_rows: int = 256
    spill: float = 0.1
    max_spills: int = 5
    tile_rows: int = 1_024
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and 0 <= self.spill <= 1
        ):
            raise InvalidSettingError(
                "threshold, recall and spill must lie between 0 and 1"
            )
        if min(self.leaf_rows, self.tile_rows) < 1:
            raise InvalidSettingError("leaves and tiles must hold at least one vector")

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the tree depth and number of trees needed for ``num_vectors`` vectors."""
        growth_factor = 1 + math.erf(self.spill / math.sqrt(2))
        depth = math.ceil(
            math.log(max(num_vectors / self.leaf_rows, 1), 2 / growth_factor)
        )
        left, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, _TRIAL_PAIRS, _TRIAL_DIMENSIONS)
        )
        left = _l2_normalize(left)
        orthogonal = _l2_normalize(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = self.threshold * left + math.sqrt(1 - self.threshold**2) * orthogonal
        left_leaves, right_leaves = (
            set(zip(*self._descend(vectors, depth, 1))) for vectors in (left, right)
        )
        tree_recall = max(
            len({pair_id for pair_id, _ in left_leaves & right_leaves}), 1
        ) / (_TRIAL_PAIRS + 1)
        return depth, math.ceil(math.log1p(-self.recall) / math.log1p(-tree_recall))

    def _descend(
        self, unit_vectors: np.ndarray, depth: int, trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trees and return parallel arrays of row indices and leaf ids. A node id is a hash of its path."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        projections = (
            unit_vectors @ rng.normal(size=(unit_vectors.shape[1], _PLANES))
        ).astype(np.float32)
        nodes = np.tile(
            rng.integers(2**64, size=trees, dtype=np.uint64), len(unit_vectors)
        )
        rows = np.repeat(np.arange(len(unit_vectors)), trees)
        spills = np.zeros(len(nodes), np.int8)
        for _ in range(depth):
            projection = projections[rows, nodes % np.uint64(_PLANES)]
            is_above = projection > 0
            should_spill = (np.abs(projection) < self.spill) & (
                spills < self.max_spills
            )
            spills += should_spill
            nodes = hash_integers(
                np.concatenate([nodes + is_above, (nodes + ~is_above)[should_spill]])
            )
            rows = np.concatenate([rows, rows[should_spill]])
            spills = np.concatenate([spills, spills[should_spill]])
        return rows, nodes.view(np.int64)

    def leaves(self, vectors: pa.Array, depth: int, trees: int) -> pa.Array:
        """Return the sorted leaf ids of each vector. Each dimensionality uses a separate forest."""
        lengths = vectors.value_lengths().to_numpy()
        rows, leaves = np.zeros((2, 0), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            local_rows, leaf_ids = self._descend(
                _l2_normalize(_to_scaled_matrix(vectors.take(indices))), depth, trees
            )
            rows = np.append(rows, indices[local_rows])
            leaves = np.append(leaves, leaf_ids)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
        return pa.ListArray.from_arrays(offsets, leaves[np.lexsort([leaves, rows])])


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling rows by powers of two so squares cannot overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _shared_leaf_mask(earlier_leaves: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of vectors that share an earlier leaf."""
    rows = lengths_to_sequence_ids(pc.list_value_length(earlier_leaves).to_numpy())
    leaves, columns = np.unique(
        pc.list_flatten(earlier_leaves).to_numpy(), return_inverse=True
    )
    shares_leaf = np.zeros((len(earlier_leaves), len(earlier_leaves)), bool)
    for start in range(0, len(leaves), _LEAVES_PER_BATCH):
        membership = np.zeros(
            (len(earlier_leaves), min(_LEAVES_PER_BATCH, len(leaves) - start)),
            np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _LEAVES_PER_BATCH)
        membership[rows[in_batch], columns[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf


def _compare_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's match count and local component root, excluding matches from earlier leaves."""
    matrix = _to_scaled_matrix(rows["vector"])
    tile_ids = rows["tile"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    if rows["low_tile"][0] != rows["high_tile"][0]:
        adjacency &= tile_ids[:, None] != tile_ids
    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    rows = rows.select(["vec_id", "copies", "earlier"]).take(matched_indices)
    adjacency = adjacency[
        np.ix_(matched_indices, matched_indices)
    ] & ~_shared_leaf_mask(rows["earlier"])
    ids = rows["vec_id"].to_numpy()
    match_counts = adjacency @ rows["copies"].to_numpy()
    roots = ids[find_component_roots(len(ids), *np.nonzero(np.triu(adjacency)))]
    return pa.table({"vec_id": ids, "links": match_counts, "root": roots}).filter(
        match_counts > 0
    )


def _tiled_leaves(indexed_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Explode vectors into one row per leaf and tile pair, each including the vector's earlier leaves."""
    leaf_sizes = (
        indexed_vectors.selectExpr("explode(leaves) AS leaf").groupBy("leaf").count()
    )
    oversized_leaves = LookupTable(
        leaf_sizes.filter(f"count > {tile_rows}").selectExpr(
            "leaf", f"ceil(count / {tile_rows}) AS tiles"
        ),
        ["leaf"],
    )
    leaf_assignments = indexed_vectors.selectExpr(
        "*", "posexplode(leaves) AS (turn, leaf)"
    ).selectExpr(
        "vec_id", "copies", "vector", "leaf", "slice(leaves, 1, turn) AS earlier"
    )
    return (
        oversized_leaves.attach(leaf_assignments)
        .fillna(1, "tiles")
        .selectExpr(
            "*",
            "pmod(hash(vec_id), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS met",
        )
        .selectExpr(
            "* EXCEPT (tiles, met)",
            "least(tile, met) AS low_tile",
            "greatest(tile, met) AS high_tile",
        )
    )


@keeps_only_result
def near_duplicate_vectors(
    embeddings: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity, computed in double precision, meets the threshold.

    Identical vectors are deduplicated before comparison and always match each other. Vectors that are null,
    empty, all zero or contain a null or non-finite value never match, and neither do vectors of different
    lengths. A row with a null ``vec_id`` never matches, gets a null component and is kept. Duplicate rows count
    as identical vectors and produce duplicate output rows. Other columns are ignored, and empty input produces
    empty output.

    Returns:
        One row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id``
        (the minimum id in its connected component) and ``kept`` (whether the row has that id).
    """
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    valid_vectors = vectors.filter(_IS_VALID_VECTOR)
    distinct_vectors = materialize(
        valid_vectors.groupBy("vector").agg(
            *named_columns(vec_id="min(vec_id)", copies="count(*)")
        ),
        "vectors",
    )
    depth, trees = forest.shape(distinct_vectors.count())
    indexed_vectors = with_computed(
        distinct_vectors,
        "leaves",
        partial(forest.leaves, depth=depth, trees=trees),
        "vector",
        "array<long>",
    )
    matches = map_groups(
        _tiled_leaves(materialize(indexed_vectors, "leaves"), forest.tile_rows),
        ["leaf", "low_tile", "high_tile"],
        partial(_compare_tiles, threshold=forest.threshold),
        "vec_id long, links long, root long",
    )
    matches = materialize(matches, "found")
    clustered_vectors = with_component(
        distinct_vectors.join(
            matches.groupBy("vec_id").agg(*named_columns(links="sum(links)")),
            "vec_id",
            "left",
        ),
        connected_components(matches.select("vec_id", "root")),
        "vec_id",
    ).selectExpr(
        "vector",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "component AS component_id",
    )
    invalid_rows = vectors.filter(f"({_IS_VALID_VECTOR}) IS NOT true").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_vectors.join(clustered_vectors, "vector")
        .drop("vector")
        .unionByName(invalid_rows)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )
