"""Pick lists for the intake form: categories, subcategories per category, and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions import json_text
from caseflow.functions.sql import evaluated_once, literal, named_columns
from caseflow.functions.text import natural_sort_key
from caseflow.operators.joins import LookupTable
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.scalars import collect_global_aggregates, with_global_aggregates
from caseflow.schema import CATALOG_DOCS_SCHEMA, UNKNOWN, require_columns

_EMPTY_DOCUMENT = {"categories": [], "cat_subcat_map": {}, "locations": []}

_LIST_KEYS = ["list_name", "parent_category"]
_ENTRY_KEYS = [*_LIST_KEYS, "entry"]

# Maps each ticket field to SQL expressions for its list name, parent category and entry.
_TICKET_ENTRIES = {
    "category": ("'categories'", "''", "category"),
    "subcategory": ("'subcategories'", "category", "subcategory"),
    "location": ("'locations'", "''", "location"),
}


def read_catalogs(documents: DataFrame) -> DataFrame:
    """Parse each document, adding ``lists`` of (list_name, parent_category, entries) and a ``readable`` flag.

    A document is readable if it is a single JSON object whose ``categories`` and ``locations`` are string arrays
    and whose ``cat_subcat_map`` is an object of string arrays. Any of the three fields may be missing or null.
    """
    require_columns(documents, CATALOG_DOCS_SCHEMA.names, "the catalog documents")

    def get_field(name: str) -> str:
        return (
            f"coalesce({json_text.member('document', name)}, '{_EMPTY_DOCUMENT[name]}')"
        )

    def build_pick_list(name: str, parent: str, value: str) -> str:
        entries = f"transform({json_text.as_list(value)}, item -> {json_text.as_text('item')})"
        return f"named_struct('list_name', '{name}', 'parent_category', {parent}, 'entries', {entries})"

    flat_lists = ", ".join(
        build_pick_list(name, "''", get_field(name))
        for name in ("categories", "locations")
    )
    nested_list = build_pick_list(
        "subcategories", json_text.as_text("pair.key"), "pair.value"
    )
    lists = f"concat(array({flat_lists}), transform({json_text.deduplicate_entries('by_category')}, pair -> {nested_list}))"
    all_strings = "forall(lists, it -> forall(it.entries, entry -> entry IS NOT NULL))"
    return (
        documents.selectExpr(
            "*", evaluated_once(parsed=json_text.parse_document("body"))
        )
        .selectExpr("*", f"{json_text.document_members('parsed')} AS members")
        .selectExpr(
            "*", f"{json_text.with_defaults('members', _EMPTY_DOCUMENT)} AS document"
        )
        .selectExpr(
            "*",
            evaluated_once(
                by_category=json_text.as_members(get_field("cat_subcat_map"))
            ),
        )
        .selectExpr("*", evaluated_once(lists=lists))
        .selectExpr(
            *CATALOG_DOCS_SCHEMA.names,
            "lists",
            f"members IS NOT NULL AND {all_strings} IS true AS readable",
        )
    )


def _explode_lists(catalogs: DataFrame) -> DataFrame:
    return catalogs.filter("readable").selectExpr("catalog_id", "inline(lists)")


def catalog_entries(catalogs: DataFrame) -> DataFrame:
    """Explode readable catalogs into one row per entry, numbered in natural sort order. Locations keep document order."""
    sort_key = f"if(list_name = 'locations', NULL, {natural_sort_key('entry')})"
    keyed_entries = f"transform(entries, (entry, place) -> named_struct('key', {sort_key}, 'place', place, 'entry', entry))"
    return (
        _explode_lists(catalogs)
        .selectExpr(
            "catalog_id",
            *_LIST_KEYS,
            f"posexplode(sort_array({keyed_entries}).entry) AS (place, entry)",
        )
        .selectExpr("catalog_id", *_LIST_KEYS, "place + 1 AS entry_position", "entry")
    )


def check_against_catalog(new_tickets: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Check whether each ticket's category, subcategory and location are in the latest readable catalog."""
    latest = collect_global_aggregates(
        catalogs.filter("readable"),
        id="max(struct(published_at, catalog_id)).catalog_id",
    )
    latest_id = f"bigint({literal(latest['id'])})"
    entries = _explode_lists(catalogs.filter(f"catalog_id = {latest_id}")).selectExpr(
        *_LIST_KEYS, "explode(entries) AS entry"
    )
    entry_lookup = LookupTable(
        entries.distinct().selectExpr("*", "true AS listed"), _ENTRY_KEYS
    )
    checked = new_tickets.selectExpr(
        "submission_id", f"{latest_id} AS catalog_id", *_TICKET_ENTRIES
    )
    for field, key_exprs in _TICKET_ENTRIES.items():
        joined = entry_lookup.attach(
            checked.select("*", *named_columns(**dict(zip(_ENTRY_KEYS, key_exprs))))
        )
        checked = joined.selectExpr(
            *checked.columns, f"listed IS true AS {field}_listed"
        )
    return checked.drop(*_TICKET_ENTRIES)


def build_catalog(cases: DataFrame) -> DataFrame:
    """Build pick lists from historical tickets. Locations use lexicographic order; other lists use natural sort order."""
    stack_args = ", ".join(
        expr for key_exprs in _TICKET_ENTRIES.values() for expr in key_exprs
    )
    entries = (
        cases.selectExpr(
            f"stack({len(_TICKET_ENTRIES)}, {stack_args}) AS ({', '.join(_ENTRY_KEYS)})"
        )
        .filter(f"{literal(UNKNOWN)} NOT IN (parent_category, entry)")
        .distinct()
        .selectExpr(
            "*",
            f"if(list_name = 'locations', NULL, {natural_sort_key('entry')}) AS natural_order",
        )
    )
    numbered = OrderedGroups.computed_once(
        entries, _LIST_KEYS, ["natural_order", "entry"]
    ).numbered("place")
    return numbered.selectExpr(*_LIST_KEYS, "int(place) AS entry_position", "entry")


def catalog_document(entries: DataFrame) -> DataFrame:
    """Serialize ``build_catalog`` output as the ordered lines of one JSON document that ``read_catalogs`` can parse.

    Each entry is a separate line with its own delimiters, so no single task or value has to hold an entire list.
    """

    def to_json_string(expr: str) -> str:
        return rf"regexp_replace(to_json(array({expr})), r'\A.|.\z', '')"

    first_parent = {
        "first_parent": "min(parent_category) FILTER (WHERE list_name = 'subcategories')"
    }
    prefix = f"""CASE
        WHEN entry_position > 1 THEN ','
        WHEN list_name = 'subcategories'
            THEN if(parent_category = first_parent, '', '],') || {to_json_string("parent_category")} || ':['
        ELSE ''
    END"""
    entry_lines = with_global_aggregates(entries, entries, **first_parent).selectExpr(
        "2 * array_position(array('categories', 'subcategories', 'locations'), list_name) AS section",
        "parent_category",
        "entry_position",
        f"{prefix} || {to_json_string('entry')} AS line",
    )
    wrapper_lines = with_global_aggregates(
        entries.sparkSession.range(1), entries, **first_parent
    ).selectExpr(
        """stack(4,
            1, '{"categories":[',
            3, '],"cat_subcat_map":{',
            5, if(first_parent IS NULL, '', ']') || '},"locations":[',
            7, ']}') AS (section, line)"""
    )
    document = entry_lines.unionByName(wrapper_lines, allowMissingColumns=True)
    return document.orderBy("section", "parent_category", "entry_position").select(
        "line"
    )
