"""Mix sources to target weights using systematic sampling.

Every document in a source has the same expected number of copies. The cumulative sum of these expectations,
shifted by one random offset, assigns each document an interval, and the document is emitted once per
integer in that interval. Documents are sorted by size, so the word count sampled from a source
differs from its target by less than the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.numbers import ratio_or_zero, total
from caseflow.functions.sql import literal, named_columns
from caseflow.llm.records import RECORD, unwrap_records, wrap_records
from caseflow.llm.text_sql import uniform, word_count
from caseflow.operators.joins import LookupTable
from caseflow.operators.ordering import FINE_SEGMENT_ROWS, OrderedGroups
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.schema import SEED
from caseflow.storage.scratch import keeps_only_result, materialize

# Weights keyed by source name, or a sequence cycled over the sources in code-point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_NEW_ROW_ID = "monotonically_increasing_id()"


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    numbered_df = OrderedGroups.computed_once(sources, [], ["source"]).numbered(
        "source_no"
    )
    if isinstance(weights, Mapping):
        cases = [
            f"WHEN source <=> {literal(name)} THEN {literal(float(value))}"
            for name, value in weights.items()
        ]
        weight = f"CASE {' '.join(cases)} ELSE 0D END"
    else:
        weight = f"array({', '.join(literal(float(value)) for value in weights)})[(source_no - 1) % {len(weights)}]"
    return materialize(numbered_df.selectExpr("*", f"{weight} AS weight"), "sources")


def _words_per_weight(sources: DataFrame, word_cap: str, total_share: float) -> float:
    """Compute words per unit of weight, redistributing the excess of sources at ``word_cap`` to uncapped sources."""
    words_per_unit = 0.0
    while True:
        is_capped = f"weight * {literal(words_per_unit)} >= {word_cap}"
        remaining_words, uncapped_weight = collect_global_aggregates(
            sources,
            words=f"{total('source_size')} * {literal(total_share)} - {total(f'if({is_capped}, {word_cap}, 0)')}",
            weight=total(f"if({is_capped}, 0, weight)"),
        )
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_unit:
            return words_per_unit
        words_per_unit = remaining_words / uncapped_weight


@keeps_only_result
def _plan_rows(
    rows: DataFrame, weights: Weights, max_repeats: int, total_share: float, seed: int
) -> DataFrame:
    """Compute the ``plan_mix`` result for wrapped documents, preserving each one's unique ``row_id``."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or max_repeats < 1
        or total_share < 0
    ):
        raise InvalidSettingError(
            "give weights and a total share of at least 0, and allow at least one repeat"
        )
    text_stats = named_columns(
        size=word_count(f"{RECORD}.text"), digest=f"xxhash64({RECORD}.text)"
    )
    sizes_df = materialize(
        rows.select("row_id", f"{RECORD}.doc_id", f"{RECORD}.source", *text_stats),
        "sizes",
    )
    sources = _with_source_weights(
        sizes_df.groupBy("source").agg(*named_columns(source_size="sum(size)")), weights
    )
    word_cap = f"source_size * {max_repeats}"
    target = f"least(double({word_cap}), weight * {literal(_words_per_weight(sources, word_cap, float(total_share)))})"
    targets = LookupTable(
        sources.selectExpr(
            "struct(source) AS key", "source_no", "source_size", f"{target} AS target"
        ),
        ["key"],
    )
    ranked_df = OrderedGroups(
        targets.attach(sizes_df.selectExpr("*", "struct(source) AS key")),
        ["source_no"],
        ["size", f"xxhash64({seed}, doc_id)", "digest", "row_id"],
        FINE_SEGMENT_ROWS,
    ).numbered("place")

    # The prefix sum of equal expectations is a product. The integer part is added separately to avoid rounding error.
    expected_copies = ratio_or_zero("target", "source_size")
    cumulative_extra = (
        f"floor({{}} * ({expected_copies} % 1) + {uniform(str(seed), 'source')})".format
    )
    copies = f"int(floor({expected_copies}) + {cumulative_extra('place')} - {cumulative_extra('(place - 1)')})"
    return ranked_df.selectExpr(
        "row_id",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"{copies} AS copies",
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    max_repeats: int = 3,
    total_share: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A budget of ``total_share`` times the total word count is allocated to sources by ``weights``. Each target is
    capped at ``max_repeats`` times its source's size; the excess is redistributed to the other sources by weight.

    Null text has size 0, null is treated as a regular source, and sources missing from a mapping have weight 0.
    Every row is a document, even if its ``doc_id`` is null or duplicated. Ties in size are broken by hashes of
    the id and text, so results are deterministic. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``.
    """
    return _plan_rows(
        wrap_records(documents, row_id=_NEW_ROW_ID),
        weights,
        max_repeats,
        total_share,
        seed,
    ).drop("row_id")


def _with_stable_ids(documents: DataFrame) -> DataFrame:
    """Wrap rows with a unique ``row_id``, stable across reads. Materializes them unless ``doc_id`` is a valid key."""
    if (
        documents.groupBy("doc_id")
        .count()
        .filter("doc_id IS NULL OR count > 1")
        .isEmpty()
    ):
        return wrap_records(documents, row_id="doc_id")
    return materialize(wrap_records(documents, row_id=_NEW_ROW_ID), "identified")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    max_repeats: int = 3,
    total_share: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Build the mixed dataset by emitting each row, with all its columns, as many times as ``plan_mix`` specifies."""
    rows = _with_stable_ids(documents)
    plan_df = (
        _plan_rows(rows, weights, max_repeats, total_share, seed)
        .filter("copies > 0")
        .select("row_id", "copies")
    )
    # Force a sort-merge join: the plan has a row per document, so it must not be broadcast even if it compresses well.
    return unwrap_records(
        rows.join(plan_df.hint("merge"), "row_id").selectExpr(
            RECORD, "explode(sequence(1, copies))"
        )
    )
