"""Dictionary encoding of intake fields and routing labels, fitted on the training split only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.sql import array_of, named_columns
from caseflow.operators.joins import LookupTable
from caseflow.operators.ordering import OrderedGroups, most_frequent, top_k_rows
from caseflow.operators.scalars import with_global_aggregates
from caseflow.operators.split import IS_TEST, IS_TRAIN
from caseflow.schema import INTAKE_TEXT, LINK_FLAGS

# Number of routing classes, taken from the resolving groups with the most tickets.
ROUTING_GROUPS = 12

_ENTRY_KEYS = ["field_name", "field_value"]


def _field_values(template: str = "{}") -> str:
    """Build SQL that unpivots a ticket's text fields into (field_name, field_value) rows."""
    pairs = ", ".join(f"'{field}', {template.format(field)}" for field in INTAKE_TEXT)
    return f"stack({len(INTAKE_TEXT)}, {pairs}) AS (field_name, field_value)"


def training_values(tickets: DataFrame) -> DataFrame:
    """Count tickets per distinct value of each text field in the training split."""
    return (
        tickets.filter(IS_TRAIN)
        .selectExpr(_field_values())
        .groupBy(*_ENTRY_KEYS)
        .agg(*named_columns(tickets="count(*)"))
    )


def intake_dictionary(tickets: DataFrame) -> DataFrame:
    """Return ``training_values`` with a zero-based ``code``, assigned in lexicographic order within each field."""
    numbered = OrderedGroups.computed_once(
        training_values(tickets), ["field_name"], ["field_value"]
    ).numbered("place")
    return numbered.selectExpr(*_ENTRY_KEYS, "int(place - 1) AS code", "tickets")


def routing_groups(tickets: DataFrame, num_groups: int = ROUTING_GROUPS) -> list[str]:
    """Return the names of the ``top_resolving_groups``, by descending ticket count."""
    return most_frequent(tickets.filter(IS_TRAIN), "final_resolving_group", num_groups)


def routing_label(groups: list[str]) -> str:
    """Build SQL for the zero-based index of a ticket's resolving group in sorted ``groups``, or null if absent."""
    return f"int(nullif(array_position({array_of(sorted(groups))}, final_resolving_group), 0) - 1)"


def top_resolving_groups(
    tickets: DataFrame, num_groups: int = ROUTING_GROUPS
) -> DataFrame:
    """Return the top resolving groups, ranked by training ticket count and labelled in name order."""
    groups = (
        tickets.groupBy("final_resolving_group")
        .agg(
            *named_columns(
                train_tickets=f"count_if({IS_TRAIN})",
                test_tickets=f"count_if({IS_TEST})",
            )
        )
        .filter("train_tickets > 0")
    )
    return top_k_rows(
        groups, ["-train_tickets", "final_resolving_group"], num_groups, "group_rank"
    ).selectExpr(
        "final_resolving_group",
        "group_rank",
        "row_number() OVER (ORDER BY final_resolving_group) - 1 AS routing_label",
        "train_tickets",
        "test_tickets",
    )


def encode_intake(
    tickets: DataFrame, dictionary: DataFrame, groups: list[str]
) -> DataFrame:
    """Encode split tickets as numeric features with breach and routing labels. Values unseen in training map to -1."""
    code_lookup = LookupTable(dictionary.select(*_ENTRY_KEYS, "code"), _ENTRY_KEYS)
    for field in INTAKE_TEXT:
        with_join_keys = tickets.selectExpr(
            "*", f"'{field}' AS field_name", f"{field} AS field_value"
        )
        tickets = code_lookup.attach(with_join_keys).selectExpr(
            *tickets.columns, f"coalesce(code, -1) AS {field}_code"
        )
    return tickets.selectExpr(
        "number",
        "split",
        "open_hour",
        "open_dayofweek",
        *[f"{field}_code" for field in INTAKE_TEXT],
        *LINK_FLAGS,
        "is_breached",
        f"{routing_label(groups)} AS routing_label",
    )


def decode_intake(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the decoded text columns to the output of ``encode_intake``. Code -1 decodes to null."""
    value_lookup = LookupTable(
        dictionary.select(*_ENTRY_KEYS, "code"), ["field_name", "code"]
    )
    for field in INTAKE_TEXT:
        with_join_keys = encoded.selectExpr(
            "*", f"'{field}' AS field_name", f"{field}_code AS code"
        )
        encoded = value_lookup.attach(with_join_keys).selectExpr(
            *encoded.columns, f"field_value AS {field}"
        )
    return encoded


def unseen_intake_values(new_tickets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return values in new tickets that were unseen in training, with their frequency and first and last timestamps."""
    unseen = (
        new_tickets.selectExpr("received_at", _field_values("coalesce({}, '')"))
        .groupBy(*_ENTRY_KEYS)
        .agg(
            *named_columns(
                submissions="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
        .join(dictionary, _ENTRY_KEYS, "anti")
    )
    return with_global_aggregates(
        unseen, new_tickets, all_submissions="count(*)"
    ).selectExpr(
        *_ENTRY_KEYS,
        "submissions",
        "submissions / all_submissions AS share",
        "first_seen",
        "last_seen",
    )
