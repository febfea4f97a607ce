"""Document fingerprints based on scaled sketches (FracMinHash), implemented in pure SQL.

A sketch keeps every shingle hash in a fixed fraction at the bottom of the hash range. Its size therefore
grows with the text, and all sketches sample the same shingles. This makes texts of very different lengths
comparable, and means that the union of two sketches is the sketch of both texts' shingles.

A fingerprint is a struct of the sampled ``hashes`` and a ``digest`` of all the words. The digest
distinguishes texts that are too short to have any sampled hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.numbers import ratio_or_zero
from caseflow.functions.sql import let, named_columns
from caseflow.llm.records import unwrap_records, wrap_records
from caseflow.llm.text_sql import lower_words, shingle_hashes

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def fingerprint(
    text: str, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> str:
    """Return SQL to fingerprint the full text, ignoring case and whitespace. Null is treated as empty (no hashes)."""
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise InvalidSettingError(
            "the fraction must lie above 0 and at most at 1, and a shingle needs a word"
        )
    is_sampled = f"shiftrightunsigned(hash, 2) < {int(fraction * 2**62)}"
    sketch = f"sort_array(array_distinct(filter({shingle_hashes('words', shingle_words)}, hash -> {is_sampled})))"
    return let(
        "words",
        lower_words(text),
        f"named_struct('digest', xxhash64(words), 'hashes', {sketch})",
    )


def format_fingerprint(column: str) -> str:
    """Return SQL to format a fingerprint as a string: the digest followed by the hashes, in base 36."""
    return f"array_join(transform(array_prepend({column}.hashes, {column}.digest), hash -> conv(hex(hash), 16, 36)), ' ')"


def _estimate_overlap_ratio(left: str, right: str, denominator: str) -> str:
    overlap = f"size(array_intersect({left}.hashes, {right}.hashes))"
    return f"if({left}.digest = {right}.digest, 1D, {let('shared', overlap, ratio_or_zero('shared', denominator))})"


def containment(query: str, reference: str) -> str:
    """Estimate the fraction of ``query`` shingles in ``reference``: 1 for equal texts, else 0 if it has no hashes."""
    return _estimate_overlap_ratio(query, reference, f"size({query}.hashes)")


def resemblance(left: str, right: str) -> str:
    """Estimate the Jaccard similarity of two texts' shingles: 1 for equal texts, else 0 if there are no hashes."""
    return _estimate_overlap_ratio(
        left, right, f"size({left}.hashes) + size({right}.hashes) - shared"
    )


def with_fingerprints(
    documents: DataFrame,
    text: str = "text",
    output_col: str = "fingerprint",
    **options: float,
) -> DataFrame:
    """Add or replace ``output_col`` with the fingerprint of the SQL expression ``text``.

    Rows are processed independently: duplicate rows are preserved, and empty input produces empty output.
    """
    return unwrap_records(
        wrap_records(documents, mark=fingerprint(text, **options)),
        **{output_col: "mark"},
    )


def merge_sketches(fingerprinted: DataFrame) -> DataFrame:
    """Merge the sketches of all documents, returning one row per ``hash`` so the result can scale to any size."""
    return fingerprinted.selectExpr("explode(fingerprint.hashes) AS hash").distinct()


def estimate_containment(fingerprinted: DataFrame, sketch: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in a sketch from ``merge_sketches``; 0 if it has no hashes."""
    hashes = fingerprinted.selectExpr(
        "doc_id", "explode_outer(fingerprint.hashes) AS hash"
    )
    joined = hashes.join(sketch.selectExpr("hash", "true AS is_found"), "hash", "left")
    return joined.groupBy("doc_id").agg(
        *named_columns(containment=ratio_or_zero("count(is_found)", "count(hash)"))
    )
