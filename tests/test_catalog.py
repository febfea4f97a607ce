"""Tests for loading and publishing pick list catalogs, and for validating tickets against them."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from caseflow.operators.cases import case_matrix
from caseflow.plans import ingest
from caseflow.queries import data, serving
from caseflow.sources.inputs import read_catalog_files
from tests import brute_force, made_up
from tests.compare import assert_same_rows

# Synthetic catalog documents. All but the first five are deliberately invalid.
BODIES = [
    "{}",
    '{"categories": null, "cat_subcat_map": null, "locations": ["Site 9", "Site 10", "Site 9"], "other": 5}',
    '{"categories": 5, "categories": ["telex 10", "Telex 02", "telex 2", "", "~", "a\\"b"]}',
    '{"cat_subcat_map": {"A": [1], "": ["x"], "A": ["b 10", "b 9"], "B": []}}',
    '{"categories": ["Net 4", "Net 4"], "cat_subcat_map": {"Net 42": ["Topic 2", ""]}, "locations": ["Site 9"]}',
    *(
        None,
        "",
        "[]",
        "{} {}",
        '{"categories": ["cut',
        '{"categories": "A"}',
        '{"categories": "[]"}',
        '{"locations": {}}',
    ),
    *(
        '{"categories": [1]}',
        '{"categories": [null]}',
        '{"categories": [["A"]]}',
        '{"cat_subcat_map": []}',
    ),
    *(
        '{"cat_subcat_map": "{}"}',
        '{"cat_subcat_map": {"A": null}}',
        '{"cat_subcat_map": {"A": "B"}}',
    ),
]


@pytest.fixture(scope="module", params=["supplied", "odd", "none readable"])
def catalog_dir(request, data_dir, tmp_path_factory):
    if request.param == "supplied":
        return data_dir
    documents = [
        {"catalog_id": n, "published_at": made_up.at(n // 3), "body": body}
        for n, body in enumerate(BODIES)
    ]
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("catalogs"),
        catalog_docs=documents if request.param == "odd" else documents[5:],
        new_tickets=made_up.make_edge_case_tables()["new_tickets"],
    )


def parse_valid_catalogs(spark, folder) -> dict[int, dict]:
    documents = (
        data.table(spark, folder, "catalog_docs")
        .orderBy("published_at", "catalog_id")
        .collect()
    )
    return {
        row.catalog_id: pick_lists
        for row in documents
        if (pick_lists := brute_force.parse_pick_lists(row.body)) is not None
    }


def test_valid_catalog_entries_are_served_in_natural_order(spark, catalog_dir):
    expected = [
        (catalog_id, *key, position, entry)
        for catalog_id, pick_lists in parse_valid_catalogs(spark, catalog_dir).items()
        for key, entries in pick_lists.items()
        for position, entry in enumerate(entries, 1)
    ]
    assert_same_rows(serving.serve_catalog(spark, catalog_dir), expected)


def test_tickets_are_checked_against_latest_valid_catalog(spark, catalog_dir):
    catalog_id, pick_lists = [
        (None, {}),
        *parse_valid_catalogs(spark, catalog_dir).items(),
    ][-1]
    expected = [
        (
            ticket.submission_id,
            catalog_id,
            ticket.category in pick_lists.get(("categories", ""), []),
            ticket.subcategory
            in pick_lists.get(("subcategories", ticket.category), []),
            ticket.location in pick_lists.get(("locations", ""), []),
        )
        for ticket in data.table(spark, catalog_dir, "new_tickets").collect()
    ]
    assert_same_rows(serving.catalog_check(spark, catalog_dir), expected)


def test_invalid_documents_are_quarantined_and_logged(spark, workspace, caplog):
    documents = [{"catalog_id": n, "body": body} for n, body in enumerate(BODIES)]
    ingest.load_catalogs(
        made_up.make_table_df(spark, "catalog_docs", documents), workspace
    )
    assert_same_rows(
        workspace.rejected_catalogs.read().select("catalog_id", "body"),
        list(enumerate(BODIES))[5:],
    )
    assert f"{len(BODIES) - 5} catalog documents are unreadable" in caplog.text


def test_published_catalog_round_trips(spark, odd_dir, workspace):
    entries = ingest.publish_catalog(case_matrix(data.log(spark, odd_dir)), workspace)
    reloaded = ingest.load_catalogs(
        read_catalog_files(spark, workspace.catalog.folder), workspace
    )
    assert_same_rows(reloaded.drop("catalog_id"), entries)


def read_published_catalog(workspace) -> tuple[int, dict]:
    part_files = sorted(Path(workspace.catalog.folder).glob("part-*"))
    return len(part_files), json.loads(
        "".join(path.read_text(encoding="utf-8") for path in part_files)
    )


def test_large_catalog_part_files_form_single_json_document(spark, workspace):
    cases = spark.range(150_000).selectExpr(
        "'Net ' || id div 3 AS category",
        "'Topic ' || id % 3 * 5 AS subcategory",
        "sha2(string(id), 256) AS location",
    )
    ingest.publish_catalog(cases, workspace)
    num_parts, document = read_published_catalog(workspace)
    assert num_parts > 1
    assert document["categories"] == [f"Net {n}" for n in range(50_000)]
    assert document["cat_subcat_map"] == dict.fromkeys(
        document["categories"], ["Topic 0", "Topic 5", "Topic 10"]
    )
    assert (
        document["locations"] == sorted(set(document["locations"]))
        and len(document["locations"]) == 150_000
    )

    catalog_docs = made_up.make_table_df(
        spark, "catalog_docs", [{"body": json.dumps(document | {"locations": []})}]
    )
    assert ingest.load_catalogs(catalog_docs, workspace).count() == 200_000


def test_empty_catalog_is_published_as_valid_document(spark, workspace):
    ingest.publish_catalog(
        case_matrix(made_up.log(spark, made_up.update("A"))), workspace
    )
    assert read_published_catalog(workspace)[1] == {
        "categories": [],
        "cat_subcat_map": {},
        "locations": [],
    }
