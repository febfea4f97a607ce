"""Tests for main-text extraction. The inline pages are synthetic and use layouts never generated for training."""

from __future__ import annotations

import html
import random
import re
import time

import numpy as np
import pytest

from caseflow.llm.extraction import (
    ExtractorTrainingConfig,
    extract_main_text,
    train_extractor,
)
from caseflow.llm.html_blocks import block_vectors, read_blocks
from caseflow.llm.layouts import generate_synthetic_page
from caseflow.llm.lstm import SequenceLabeller
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import make_df

TITLE = "The harbour reopens after the storm"
FIRST_PARAGRAPH = "The harbour opened again on Monday, three weeks after a storm tore through its wall and sank two boats."
SECOND_PARAGRAPH = "Engineers say that the repairs will last until spring, although ferries can already use the southern pier."
THIRD_PARAGRAPH = "Local traders, who lost most of their autumn income, have asked the council for help with their rents."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE = "\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])
MENU = '<ul><li><a href="/">Home</a><li><a href="/news?a=1&b=>">News</a><li><a href="/sport">Sport</a></ul>'
READER_COMMENT = "I have lived here for forty years and have never seen anything like it, and I doubt the wall will hold."

LAYOUTS = {
    "semantic tags": f"""<header><h1>Daily Tide</h1><nav>{MENU}</nav></header>
        <div role="dialog"><p>We use cookies.</div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<aside><p>{READER_COMMENT}</aside><p>{SECOND_PARAGRAPH}
        <div class="inlineAd">Boats at half price.</div><p>{THIRD_PARAGRAPH}<footer>Filed under Town</footer></article>
        <section id="comments"><h2>3 comments</h2>{f"<article><p>{READER_COMMENT}</article>" * 3}</section></main>
        <form><p>Subscribe to our letter.<input><button>Go</button></form><footer><p>&copy; Daily Tide</footer>""",
    "class names": f"""<BODY class="has-sidebar"><DIV id=top-menu>{MENU}</DIV><div class="page with-sidebar">
        <div class="story"><h1>{TITLE}</h1>{BODY}</div><div class='sidebar'><h3>About</h3><p>{READER_COMMENT}</div>
        <div class="comment-list"><div><b>Ann</b><p>{READER_COMMENT}</div></div></div><div id="foot">Imprint</div>""",
    "anonymous boxes": f"""<div class="x1">{MENU}</div><div class="x2"><h1>{TITLE}</h1>{BODY}</div>
        <div class="x3"><h3>Most read</h3>{MENU}</div><div class="x4">&copy; 2024. All rights reserved.</div>""",
    "table in a form": f"""<form id="page"><table><tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}<tr><td colspan=2>
        <a href="/imprint">Imprint</a> | <a href="/contact">Contact</a></table></form>""",
    "nothing else": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/pages.parquet")


@pytest.fixture(scope="module")
def labeller(pages):
    return train_extractor(pages.filter("page_id % 2 = 0"))


def extract_texts(spark, labeller, html_pages: list[str | None]) -> list[str]:
    df = with_conflicting_columns(
        make_df(spark, "html string, text int", [(page, 0) for page in html_pages])
    )
    return [row.text for row in extract_main_text(df, labeller).collect()]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a &amp;\n\tb&nbsp;&#233; &lt;p&gt; </p>", ["a & b é <p>"]),
        (
            "<p>un<b>bro</b>ken<p><i>open<br>next</div></span>",
            ["unbroken", "open", "next"],
        ),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a > b">x<svg/>y<svg><text>z</text></svg><span hidden>h</span><p style="display: none">h',
            ["xy"],
        ),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("<p>kept<script>never closed", ["kept"]),
    ],
)
def test_read_blocks_returns_visible_text(page, texts):
    assert [block.text for block in read_blocks(page)] == texts


@pytest.mark.parametrize(
    "piece", ["<div>x", '<a href="', "<!--", "</b>", "<b>x", "<", "<script", "<a ='"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    read_blocks(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_extracts_exact_text_from_holdout_pages(pages, labeller):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.sub("</?b>", "", page).split("<article>")[1].split("</article>")[0],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    holdout_df = pages.filter("page_id % 2 = 1")
    assert_same_rows(
        extract_main_text(holdout_df, labeller),
        [(*row, extract_expected_text(row.html)) for row in holdout_df.collect()],
    )


def test_extracts_article_from_unseen_layouts(spark, labeller):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, labeller, list(LAYOUTS.values())))
    ) == dict.fromkeys(LAYOUTS, ARTICLE)


def test_block_accuracy_on_unseen_synthetic_pages(labeller):
    blocks, labels = zip(
        *(
            generate_synthetic_page(re.findall(r"\w+", ARTICLE), random.Random(seed))
            for seed in range(300)
        )
    )
    probabilities = labeller.predict(
        block_vectors(sum(blocks, [])), np.array(list(map(len, blocks)))
    )
    assert ((probabilities > 0.5) == np.concatenate(labels)).mean() > 0.98


def test_handles_null_empty_and_long_pages(spark, labeller):
    long_page = f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>{BODY * 8_000}</article>"
    texts = extract_texts(
        spark,
        labeller,
        [None, "", "<html></html>", f"<nav>{MENU}</nav>", long_page, long_page],
    )
    assert texts == [
        "",
        "",
        "",
        "",
        *[
            "\n".join(
                [TITLE, *[FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH] * 8_000]
            )
        ]
        * 2,
    ]


def test_empty_input_returns_no_rows(pages):
    minimal_model = train_extractor(
        pages.limit(0), ExtractorTrainingConfig(composed_pages=5, steps=2)
    )
    assert extract_main_text(pages.limit(0), minimal_model).isEmpty()


def test_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(features=5, width=3, seed=0)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    vectors = rng.normal(size=(9, 5))
    lengths = np.array([3, 0, 5, 1])
    labels = rng.random(9) > 0.5

    def compute_loss() -> float:
        probabilities = model.predict(vectors, lengths)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(vectors, lengths, labels).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        baseline = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - baseline == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )

    baseline = model.predict(vectors, lengths)
    vectors[5] += 1
    assert np.flatnonzero(model.predict(vectors, lengths) != baseline).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]
