"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A corpus does not fit in a single tree, so documents are first assigned to overlapping *neighbourhoods* such
that every similar pair shares at least one. This relies on prefix filtering: with shingles ordered from rare
to common, two similar sets must share a shingle in their prefixes. Documents whose prefixes contain the same
cell of shingles are grouped under the most typical of them, the *pivot*. Documents with mostly unique content
are filtered out, even if they share some passages.

Neighbourhoods are split into *tiles* of bounded size. Within a tile, an R-tree prunes pairs by count vector,
and the remaining candidates are verified against their full sets. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.numbers import total
from caseflow.functions.sql import named_columns
from caseflow.llm.arrays import from_binary, lengths_to_offsets
from caseflow.llm.components import connected_components, with_component
from caseflow.llm.count_tree import CountTree, count_vectors, meets_jaccard_threshold
from caseflow.llm.records import RECORD, unwrap_records, wrap_records
from caseflow.llm.shingle_index import (
    set_summaries,
    shared_cells,
    serialize_shingle_sets,
)
from caseflow.llm.tasks import map_groups
from caseflow.operators.joins import LookupTable
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.storage.scratch import keeps_only_result, materialize

# A document's contribution to the tile size, in shingles: its set size plus a fixed per-row overhead.
_LOAD = "size + 100"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for the similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity between shingle sets for two documents to match.
        shingle_words: Number of words per shingle. A shorter text becomes a single shingle.
        tile_shingles: Target number of shingles per tile. Each task processes two tiles. Does not affect results.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.tile_shingles < 1
        ):
            raise InvalidSettingError(
                "the threshold must lie above 0 and at most at 1, and sizes must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _join_tiles(rows: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Match probe sets against indexed sets in other components. With ``spanning``, each edge merges two components."""
    rows = rows.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
    hashes, sizes = from_binary(rows["shingles"], np.uint64)
    shingle_sets = np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    ids, components, is_searchable = (
        rows[name].to_numpy().copy() for name in ("doc_id", "component", "is_indexed")
    )
    tree = CountTree(count_vectors(hashes, sizes), sizes, np.flatnonzero(is_searchable))
    edges = []
    for probe in np.flatnonzero(rows["is_probe"].to_numpy()):
        is_searchable[probe] = False
        for candidate in tree.search(
            probe, threshold, is_searchable & (components != components[probe])
        ):
            if components[candidate] == components[probe]:
                continue
            overlap = len(
                np.intersect1d(
                    shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                )
            )
            if meets_jaccard_threshold(
                overlap, size_sum := sizes[probe] + sizes[candidate], threshold
            ):
                edges.append(
                    (*sorted(ids[[probe, candidate]]), overlap, size_sum - overlap)
                )
                if spanning:
                    components[components == components[candidate]] = components[probe]
    low_ids, high_ids, intersection_sizes, union_sizes = (
        np.array(edges, np.int64).reshape(-1, 4).T
    )
    return pa.table(
        {
            "doc_id": low_ids,
            "other_id": high_ids,
            "similarity": intersection_sizes / union_sizes,
        }
    )


class _SimilarityJoin:
    """Stages and intermediate results of a similarity self-join.

    Attributes:
        members: Each input row's ``doc_id``, set ``size`` and ``representative`` (the minimum id with the same set).
    """

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        summaries = materialize(
            set_summaries(texts, similarity.shingle_words), "summaries"
        )
        distinct_sets = (
            summaries.filter("size > 0")
            .groupBy("digest", "size")
            .agg(*named_columns(first_id="min(doc_id)"))
        )
        distinct_sets = materialize(distinct_sets, "classes")
        self.members = summaries.join(
            distinct_sets.drop("size"), "digest", "left"
        ).selectExpr(
            "doc_id",
            "size",
            "if(doc_id IS NULL, NULL, coalesce(first_id, doc_id)) AS representative",
        )
        texts = texts.filter("doc_id IS NOT NULL")
        cells = shared_cells(
            texts,
            similarity.shingle_words,
            collect_global_aggregates(summaries, shingles=total("size"))[0],
        )
        self._neighbours = self._deal(
            cells.join(distinct_sets.selectExpr("first_id AS doc_id", "size"), "doc_id")
        )
        candidate_texts = LookupTable.of_values(self._neighbours, "doc_id").matching(
            texts
        )
        self._sets = materialize(
            serialize_shingle_sets(candidate_texts, similarity.shingle_words), "sets"
        )

    def _deal(self, cells: DataFrame) -> DataFrame:
        """Assign documents to neighbourhoods, returning one row per ``doc_id`` and ``pivot``."""
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        doc_window = "PARTITION BY doc_id ORDER BY holders DESC, cell DESC"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        # Prefix filter: if this is the rarest cell two sets share, their overlap is at most `rest`, the number of
        # shingles in this cell and all more common ones.
        prefixes = cells.selectExpr(
            "doc_id",
            "size",
            "cell",
            f"sum(shingles) OVER ({doc_window}) AS rest",
            f"sum(shingles * holders) OVER ({doc_window} {unbounded_frame}) / size AS typicality",
        ).filter(f"rest * {denominator} >= size * {numerator}")
        prefixes = materialize(prefixes, "fronts")

        # In a matching pair, the smaller set's `rest` must be large enough to match a set of its own size, and the
        # larger set's `rest` must be large enough to match the smaller set.
        can_match = (
            f"rest * {denominator + numerator} >= (size + {{}}) * {numerator}".format
        )
        pivots = prefixes.groupBy("cell").agg(
            *named_columns(
                held="count(*)",
                best="min(struct(-typicality AS rank, doc_id))",
                smallest=f"min(size) FILTER (WHERE {can_match('size')})",
            )
        )
        neighbours = (
            LookupTable(pivots.filter("held > 1"), ["cell"])
            .attach(prefixes, "inner")
            .filter(can_match("smallest"))
        )
        return materialize(
            neighbours.selectExpr(
                "best.doc_id AS pivot", "best.rank", "doc_id", "size"
            ).distinct(),
            "dealt",
        )

    def _tiles(self, load_expr: str) -> str:
        return f"int(ceil({load_expr} / {self._similarity.tile_shingles}))"

    def _links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        task_inputs = LookupTable(
            assignments.selectExpr("*", "doc_id = pivot AS is_pivot"), ["doc_id"]
        ).attach(self._sets, "inner")
        join_fn = partial(
            _join_tiles, threshold=self._similarity.ratio, spanning=spanning
        )
        return map_groups(
            task_inputs,
            ["pivot", "task"],
            join_fn,
            "doc_id long, other_id long, similarity double",
        )

    def links_near_pivots(self) -> DataFrame:
        """Return edges spanning most of each cluster by assigning each document to one tile with its best pivot."""
        best_pivots = self._neighbours.groupBy("doc_id", "size").agg(
            *named_columns(pivot="min(struct(rank, pivot)).pivot")
        )
        best_pivots = materialize(best_pivots, "chosen")
        tile_counts = LookupTable(
            best_pivots.groupBy("pivot").agg(
                *named_columns(tiles=self._tiles(f"sum({_LOAD})"))
            ),
            ["pivot"],
        )
        non_pivots = tile_counts.attach(best_pivots.filter("doc_id <> pivot"), "inner")
        assignments = non_pivots.selectExpr(
            "pivot", "pmod(hash(doc_id), tiles) AS task", "doc_id"
        ).union(
            tile_counts.table.selectExpr(
                "pivot", "explode(sequence(0, tiles - 1))", "pivot AS doc_id"
            )
        )
        return self._links(
            assignments.selectExpr(
                "*", "doc_id AS component", "true AS is_probe", "true AS is_indexed"
            ),
            True,
        )

    def links_between(self, components: DataFrame | None) -> DataFrame:
        """Return spanning edges between ``components``, or all edges (possibly with duplicates) if it is None.

        Within a neighbourhood, a component large enough to fill a tile gets its own group of tiles (a ``side``),
        which need not be compared with each other. Smaller components are pooled into one additional side. All
        other tile pairs are compared.
        """
        if components is None:
            neighbours = self._neighbours.selectExpr("*", "doc_id AS component")
        else:
            neighbours = materialize(
                with_component(self._neighbours, components, "doc_id"), "placed"
            )
        component_loads = neighbours.groupBy("pivot", "component").agg(
            *named_columns(load=f"sum({_LOAD})")
        )
        component_loads = component_loads.selectExpr(
            "*",
            f"if(load >= {self._similarity.tile_shingles}, component, NULL) AS side",
        )
        multi_component_pivots = LookupTable(
            component_loads.groupBy("pivot").count().filter("count > 1"), ["pivot"]
        )
        component_loads = materialize(
            multi_component_pivots.matching(component_loads), "parts"
        )
        by_side = component_loads.groupBy("pivot", *named_columns(met_side="side"))
        tile_counts = LookupTable(
            by_side.agg(*named_columns(tiles=self._tiles("sum(load)"))), ["pivot"]
        )
        doc_tiles = (
            tile_counts.attach(
                neighbours.join(component_loads, ["pivot", "component"]), "inner"
            )
            .filter("side <=> met_side")
            .selectExpr(
                "pivot",
                "doc_id",
                "component",
                "side",
                "array(side, pmod(hash(doc_id), tiles)) AS home",
            )
        )
        assignments = (
            tile_counts.attach(doc_tiles, "inner")
            .filter("side IS NULL OR NOT side <=> met_side")
            .selectExpr(
                "*",
                "explode(transform(sequence(0, tiles - 1), tile -> array(met_side, tile))) AS met",
            )
            .select(
                "pivot",
                "doc_id",
                "component",
                *named_columns(
                    task="concat(least(home, met), greatest(home, met))",
                    is_probe="home <= met",
                    is_indexed="home >= met",
                ),
            )
        )
        return self._links(assignments, spanning=components is not None)


@keeps_only_result
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster matching documents into connected components. The result is exact, but few edges are materialized.

    The full text is tokenized on ASCII whitespace, and only A to Z are lowercased. The threshold is inclusive.
    Texts that are null or have no words never match. Rows with a null id never match either, and get a null
    component. Duplicate rows produce duplicate output rows, other columns are ignored, and empty input produces
    empty output.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).
    """
    join = _SimilarityJoin(documents, similarity)
    # Materialize the edges first, since a task that both found and merged them would need two Python workers.
    initial_components = connected_components(
        materialize(join.links_near_pivots().drop("similarity"), "links")
    )
    edges = materialize(
        join.links_between(initial_components)
        .drop("similarity")
        .union(initial_components),
        "links",
    )
    return with_component(
        join.members, connected_components(edges), "representative"
    ).selectExpr("doc_id", "size AS n_shingles", "component AS component_id")


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs under the rules of ``near_duplicate_groups``. Output is quadratic in cluster size.

    Returns:
        Two DataFrames. The first has the matches between distinct sets: the representatives' ``doc_id`` and
        ``other_id`` (the larger id) and their ``similarity``. The second maps each row's ``doc_id`` to its
        ``representative``.
    """
    join = _SimilarityJoin(documents, similarity)
    return join.links_between(None).distinct(), join.members.drop("size")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per cluster, with all its columns. Rows with a null id are all kept."""
    groups = (
        near_duplicate_groups(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    dedup_flags = groups.agg(
        *named_columns(goes="every(component_id < doc_id)", is_repeated="count(*) > 1")
    )
    affected_ids = LookupTable(dedup_flags.filter("goes OR is_repeated"), ["doc_id"])
    records = wrap_records(documents, doc_id="doc_id")
    deduplicated = affected_ids.attach(records, "anti")
    repeated_ids = affected_ids.table.filter("NOT goes")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            LookupTable(repeated_ids, ["doc_id"])
            .attach(records, "semi")
            .dropDuplicates(["doc_id"])
        )
    return unwrap_records(deduplicated.select(RECORD))
