"""License notice detection in pure Spark SQL.

Texts are split into overlapping windows of word bigrams, and templates into parts short enough to fit
within one window at any offset. MinHash LSH retrieves the candidate templates that have a part similar to
a window. Each candidate is then aligned with the text around the window, and matches if the aligned
span contains enough of its shingles.

A span that contains a given fraction of a template contains at least that fraction of one of its parts. This
gives a lower bound on the Jaccard similarity of the part and a window, which determines the number of bands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseflow.errors import InvalidSettingError
from caseflow.functions.numbers import as_fraction, compare_ratio
from caseflow.functions.sql import evaluated_once, let, literal, named_columns, is_in
from caseflow.llm.license_templates import TEMPLATES, Template
from caseflow.llm.text_sql import lower_words, shingle_hashes
from caseflow.operators.joins import LookupTable
from caseflow.storage.scratch import keeps_only_result, materialize

# Notices can be as short as three words, so shingles are bigrams. Words are runs of letters and digits.
SHINGLE_WORDS = 2
_WORD = r"[\p{L}\p{N}]+"

# All measured in shingles.
WINDOW = 8
STRIDE = 4
PART = WINDOW - STRIDE + 1

BAND_ROWS = 2

# Fraction of inserted words tolerated in a notice, such as a name or a year.
SLACK = 1 / 8


def _shingles(text: str) -> str:
    return let(
        "words", lower_words(text, _WORD), shingle_hashes("words", SHINGLE_WORDS)
    )


def bands_needed(similarity: float, miss_chance: float) -> int:
    """Return the LSH band count for a false negative rate of at most ``miss_chance`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_chance) / math.log1p(-(similarity**BAND_ROWS)))


def _with_lsh_bands(df: DataFrame, num_bands: int, key_col: str) -> DataFrame:
    """Return ``key_col`` with each LSH ``band`` of the ``run`` array. Hashing is unrolled to stay within codegen."""
    elements = {f"member{i}": f"coalesce(get(run, {i}), run[0])" for i in range(WINDOW)}
    minhashes = [
        f"least({', '.join(f'xxhash64(band_no, {row}, {name})' for name in elements)})"
        for row in range(BAND_ROWS)
    ]
    return (
        df.select(key_col, *named_columns(**elements))
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band_no")
        .selectExpr(key_col, f"xxhash64({', '.join(minhashes)}) AS band")
    )


class _TemplateIndex:
    """Lookup tables of template shingles and LSH bands. Their size scales with the template list, not the corpus."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[Template],
        min_containment: float,
        miss_chance: float,
    ):
        values_sql = ", ".join(
            f"({i}, {literal(template.license)}, {literal(template.text)})"
            for i, template in enumerate(templates)
        )
        templates_df = spark.sql(
            f"VALUES {values_sql} AS templates(template_no, license, text)"
        )
        self.templates = LookupTable(
            templates_df.selectExpr(
                "template_no", "license", f"{_shingles('text')} AS wanted"
            ),
            ["template_no"],
        )
        shingle_counts = [
            row[0] for row in self.templates.table.selectExpr("size(wanted)").collect()
        ]
        if min(shingle_counts) < 2:
            raise InvalidSettingError(
                f"a template needs at least {SHINGLE_WORDS + 1} words"
            )
        self.reach = math.ceil(max(shingle_counts) * (1 + SLACK))

        part_offset = "int({} * size(wanted) div parts)".format
        parts = self.templates.table.selectExpr(
            "*", f"ceil(size(wanted) / {PART}) AS parts"
        ).selectExpr(
            "template_no",
            f"""explode(transform(sequence(0, parts - 1),
                n -> array_distinct(slice(wanted, {part_offset("n")} + 1, {part_offset("(n + 1)")} - {part_offset("n")})))) AS run""",
        )
        thresholds = [
            (math.ceil(as_fraction(min_containment) * len(part.run)), part.run)
            for part in parts.collect()
        ]
        self.bands = bands_needed(
            min(
                threshold / (WINDOW + len(shingles) - threshold)
                for threshold, shingles in thresholds
            ),
            miss_chance,
        )
        self.by_band = LookupTable(
            _with_lsh_bands(parts, self.bands, "template_no").distinct(), ["band"]
        )
        self._least_need = {
            shingle: threshold
            for threshold, shingles in sorted(thresholds, reverse=True)
            for shingle in shingles
        }

    def window_starts(self, shingles: str) -> str:
        """Return SQL for the offsets of windows with enough template shingles to match a part. Others skip MinHash."""
        required_weight = math.lcm(*self._least_need.values())
        weight_cases = " ".join(
            f"WHEN {is_in('it', [shingle for shingle, min_overlap in self._least_need.items() if min_overlap == threshold])} THEN {required_weight // threshold}"
            for threshold in sorted(set(self._least_need.values()))
        )
        hit_offsets = f"transform({shingles}, (it, i) -> if({is_in('it', self._least_need)}, i - i % {STRIDE}, -1))"
        window_weight = f"aggregate(slice({shingles}, at + 1, {WINDOW}), 0, (so_far, it) -> so_far + CASE {weight_cases} ELSE 0 END)"
        return f"filter(array_distinct(filter({hit_offsets}, at -> at >= 0)), at -> {window_weight} >= {required_weight})"


def _build_windows(documents: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Materialize candidate windows with enough ``context`` to verify any template, so texts are scanned only once."""
    context_start = f"greatest(at - {index.reach}, 0)"
    window_struct = f"""named_struct(
        'at', at, 'run', slice(shingles, at + 1, {WINDOW}),
        'context_at', {context_start}, 'context', slice(shingles, {context_start} + 1, {WINDOW + 2 * index.reach}))"""
    windows_expr = let(
        "shingles",
        _shingles("text"),
        f"transform({index.window_starts('shingles')}, at -> {window_struct})",
    )
    return materialize(
        documents.selectExpr("doc_id", f"inline({windows_expr})"), "windows"
    )


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Align each template with the text at every shingle it shares with the window, then filter by containment."""
    starts = "flatten(transform(run, (it, i) -> transform(wanted, (other, j) -> if(it = other, at + i - j, NULL))))"
    slack = f"int(size(wanted) * {SLACK})"
    span_start = f"greatest(start - {slack}, 0)"
    span = f"slice(context, {span_start} - context_at + 1, start + size(wanted) + {slack} - {span_start})"
    return (
        candidates.selectExpr(
            "*", f"explode(array_distinct(array_compact({starts}))) AS start"
        )
        .selectExpr(
            "doc_id",
            "license",
            evaluated_once(
                found=f"size(array_intersect(wanted, {span}))",
                sought="size(array_distinct(wanted))",
                places=f"transform({span}, (it, i) -> if(array_contains(wanted, it), {span_start} + i, NULL))",
            ),
        )
        .filter(compare_ratio("found", "sought", ">=", min_containment))
        .selectExpr(
            "* EXCEPT (places)",
            "array_min(places) AS first_word",
            f"array_max(places) + {SHINGLE_WORDS - 1} AS last_word",
        )
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best of overlapping matches, as related licenses share wording. Missing shingles are penalized double."""
    window_spec = "PARTITION BY doc_id ORDER BY first_word"
    prev_max_end = f"max(last_word) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cost = "2 * (sought - found) - found"
    ranking_struct = f"struct({cost} AS cost, license, found / sought AS containment, first_word, last_word)"
    return (
        matches.selectExpr(
            "*", f"coalesce(first_word > {prev_max_end}, true) AS is_apart"
        )
        .selectExpr("*", f"count_if(is_apart) OVER ({window_spec}) AS notice_no")
        .groupBy("doc_id", "notice_no")
        .agg(*named_columns(best=f"min({ranking_struct})"))
        .select("doc_id", "best.*")
        .drop("cost")
    )


@keeps_only_result
def find_notices(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Find all license notices in the ``text`` column of ``documents``.

    A notice must contain at least ``min_containment`` of a template's shingles. LSH misses it with probability
    at most ``miss_chance``. Among overlapping matches the best is kept, with ties going to the first license
    by name. Null and empty texts have no notices, rows with the same ``doc_id`` count as one document, other
    columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``license``, ``containment``, and the notice's zero-based ``first_word`` and ``last_word``.
    """
    if not templates or not 0 < min_containment <= 1 or not 0 < miss_chance < 1:
        raise InvalidSettingError(
            "give templates, and a containment and a miss chance between 0 and 1"
        )
    index = _TemplateIndex(
        documents.sparkSession, templates, min_containment, miss_chance
    )
    windows = _build_windows(documents, index)
    collisions = index.by_band.attach(
        _with_lsh_bands(windows.select("run").distinct(), index.bands, "run"), "inner"
    )
    candidates = LookupTable(
        collisions.select("run", "template_no").distinct(), ["run"]
    ).attach(windows, "inner")
    return _resolve_overlapping_matches(
        _verify_candidates(index.templates.attach(candidates, "inner"), min_containment)
    )


def license_report(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Return ``n_notices``, sorted ``licenses`` and the maximum ``containment`` (or null) for each document row."""
    notice_stats = notices.groupBy("doc_id").agg(
        *named_columns(
            n_notices="count(*)",
            licenses="sort_array(collect_set(license))",
            containment="max(containment)",
        )
    )
    return (
        documents.select("doc_id")
        .join(
            notice_stats, documents["doc_id"].eqNullSafe(notice_stats["doc_id"]), "left"
        )
        .drop(notice_stats["doc_id"])
        .selectExpr(
            "doc_id",
            "coalesce(n_notices, 0) AS n_notices",
            "coalesce(licenses, array()) AS licenses",
            "containment",
        )
    )
