"""Tests for license scanning, using notices embedded in synthetic texts."""

from __future__ import annotations

import re

import pytest

from caseflow.llm import queries
from caseflow.llm.license_templates import TEMPLATES, Template
from caseflow.llm.licenses import BAND_ROWS, bands_needed, find_notices, license_report
from tests.compare import assert_same_rows
from tests.job_log import logged_jobs
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.made_up import make_df


def test_finds_every_template_at_any_offset_without_python_udfs(spark, tmp_path):
    cases = [(template, offset) for template in TEMPLATES for offset in range(9)]
    texts = [
        f"{prose(template, offset)}\n{template.text.upper()} {prose(offset, offset % 3 * 9)}"
        for template, offset in cases
    ]
    with logged_jobs(spark, tmp_path) as jobs:
        notices_df = find_notices(documents(spark, texts))
    assert_same_rows(
        notices_df,
        [
            (
                n,
                template.license,
                1.0,
                offset,
                offset + len(re.findall(r"\w+", template.text)) - 1,
            )
            for n, (template, offset) in enumerate(cases)
        ],
    )
    assert jobs.plans and not any(
        re.search("EvalPython|InPandas|InArrow", plan) for plan in jobs.plans
    )


def test_containment_is_exact_and_counts_only_nearby_shingles(strained_spark):
    words = prose("terms", 41).split()

    def replace_words_at(*positions: int) -> str:
        return " ".join(
            "other" if position in positions else word
            for position, word in enumerate(words)
        )

    texts = [
        replace_words_at(5, 15, 25, 35),
        replace_words_at(0, 5, 15, 25, 35),
        " ".join([*words[:20], "Made", "Up", "Inc", *words[20:]]),
        f" {prose('between', 60)} ".join(
            " ".join(words[start : start + 11]) for start in range(0, 40, 10)
        ),
    ]
    notices_df = find_notices(
        documents(strained_spark, texts), [Template("Own", " ".join(words))]
    )
    assert_same_rows(
        notices_df, [(0, "Own", 32 / 40, 0, 40), (2, "Own", 39 / 40, 0, 43)]
    )


def test_report_has_one_row_per_input_row(spark):
    dual_license_text = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    rows = [
        (0, None),
        (1, ""),
        (2, "The MIT campus has all rights."),
        (3, dual_license_text),
        (3, dual_license_text),
        (None, dual_license_text),
    ]
    rows.append(
        (4, f"All rights reserved. {prose('long', 200_000)} All rights reserved.")
    )
    df = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    assert_same_rows(
        license_report(df, find_notices(df)),
        [
            *[(n, 0, [], None) for n in range(3)],
            *[(n, 2, ["CC-BY-NC-4.0", "MIT"], 1.0) for n in (3, 3, None)],
            (4, 2, ["LicenseRef-All-Rights-Reserved"], 1.0),
        ],
    )
    assert find_notices(df.limit(0)).isEmpty()


def test_finds_notices_in_sample_data_without_false_positives(spark, data_dir):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, [name for name, phrase in phrases.items() if phrase in text])
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.license_scan(spark, data_dir).select("doc_id", "licenses"), expected
    )


@pytest.mark.parametrize("similarity", [0.25, 0.5])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    num_bands = bands_needed(similarity, 1e-4)
    band_miss_rate = 1 - similarity**BAND_ROWS
    assert band_miss_rate**num_bands <= 1e-4 < band_miss_rate ** (num_bands - 1)
