"""Tests for language identification: holdout accuracy, code-switching and exact inference."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from caseflow.llm import queries
from caseflow.llm.crf import forward_backward
from caseflow.llm.languages import (
    filter_languages,
    identify_languages,
    language_spans,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose
from tests.made_up import make_df

# Three synthetic languages with different alphabets. All share the word 'so'.
LETTERS = {"north": "aeiktrn", "south": "aeiblmu", "east": "аеиктрн"}


def make_language_text(language: str, num_words: int, seed: object = "asked") -> str:
    return prose((language, seed), num_words, LETTERS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{make_language_text(lang, 9, n)} so {make_language_text(lang, 9, -n)}",
            lang,
        )
        for n, lang in enumerate([*LETTERS] * 80)
    ]
    rows += [
        (None, None, "north"),
        (1_000, "12345", "digits"),
        (1_001, "unlabelled", None),
    ]
    return train_language_model(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    potentials = rng.random((lengths.sum(), 3))
    transition_weights = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transition_weights)
    for positions in np.split(np.arange(len(potentials)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = potentials[positions, paths].prod(axis=1) * transition_weights[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    assert all(
        map(
            np.allclose,
            forward_backward(potentials, lengths, transition_weights),
            (marginals, transition_counts),
        )
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    predictions_df = queries.document_languages(spark, data_dir)
    holdout_rows = (
        predictions_df.join(documents_df, "doc_id").filter("held_out").collect()
    )
    assert (
        sum(row.lang == row.lang_pred for row in holdout_rows)
        >= 0.98 * len(holdout_rows)
        > 100
    )

    relabelled_df = documents_df.selectExpr(
        "doc_id", "text", f"if({queries.IS_HOLDOUT}, 'xx', lang) AS lang"
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions_df)


def test_detects_language_switches_and_labels_shared_word_from_context(spark, model):
    text = " ".join(
        f"{make_language_text(lang, 10, 1)} so {make_language_text(lang, 10, 2)}"
        for lang in ("north", "east", "south")
    )
    spans_df = language_spans(documents(spark, [None, text, "42"]), model)
    assert_same_rows(
        spans_df, [(1, 0, 21, "north"), (1, 21, 21, "east"), (1, 42, 21, "south")]
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark, model):
    mixed_text = (
        f"{make_language_text('north', 50_000)} {make_language_text('south', 150_000)}"
    )
    df = documents(
        spark,
        [
            None,
            "",
            "12 + 3 \u0301 😀",
            make_language_text("east", 3).upper() + "!",
            mixed_text,
            mixed_text,
        ],
    )
    predictions = identify_languages(df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "east",
        "south",
        "south",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 0.75, 0.75], abs=0.01
    )


def test_filter_preserves_rows_and_runs_inference_once(spark, model, capsys):
    df = documents(
        spark,
        [
            make_language_text("north", 30),
            make_language_text("east", 30),
            " ".join(make_language_text(lang, 30) for lang in LETTERS),
            None,
        ],
    )
    assert_same_rows(filter_languages(df, model), df.filter("doc_id < 2"))
    assert_same_rows(
        filter_languages(df, model, wanted=["east"]), df.filter("doc_id = 1")
    )
    filter_languages(df, model).explain()
    assert capsys.readouterr().out.count("in_portions(") == 1


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = train_language_model(
        make_df(spark, "doc_id long, text string, lang string", [])
    )
    assert (
        identify_languages(documents(spark, ["words"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert [
        row.text
        for row in filter_languages(
            documents(spark, ["é", "1", None]), untrained_model
        ).collect()
    ] == ["é"]
    assert identify_languages(documents(spark, []), model).isEmpty()
