"""Tests that log timestamps are parsed strictly and without regular expressions."""

from __future__ import annotations

import random
import re
from datetime import datetime

from caseflow.functions.times import parse_log_time
from tests import made_up
from tests.test_functions import evaluate


def parse_time_strictly(text: str) -> datetime | None:
    if not (
        match := re.fullmatch(
            r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?)", text, re.ASCII
        )
    ):
        return None
    day, month, year, hour, minute = map(int, match.groups())
    try:
        return (
            datetime(year, month, day, hour, minute) if 1678 <= year <= 2261 else None
        )
    except ValueError:
        return None


def test_fuzzed_timestamps_match_strict_reference_parser(spark):
    # Synthetic inputs: valid timestamps with fragments deliberately inserted, replaced or removed.
    valid_texts = [
        "1/2/2024 3:04",
        "29/02/2000 23:59",
        "31/12/2261 0:0",
        "9/10/1678 10:7",
    ]
    fragments = [
        "",
        *"0169/ :-+.TZ\t\n\x00é١",
        "00",
        ":00",
        ":00.5",
        ":00Z",
        ":00+01",
        ":0 UTC",
        ":0 GMT+1:00",
        "-1-1",
    ]
    texts = [
        text[:pos] + fragment + text[pos + num_removed :]
        for text in valid_texts
        for pos in range(len(text) + 1)
        for num_removed in (0, 1, 2, 3, 5, 20)
        for fragment in fragments
    ]
    rng = random.Random(0)
    for text in texts * 3:
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(3) :]
        )
    parsed = evaluate(spark, parse_log_time("x"), texts)
    assert [
        text
        for text, timestamp in zip(texts, parsed, strict=True)
        if timestamp != parse_time_strictly(text)
    ] == []
    assert sum(timestamp is not None for timestamp in parsed) > 200


def test_log_cleaning_plan_has_no_regex(spark, capsys):
    made_up.log(spark, made_up.update("A")).explain("extended")
    assert not re.search("rlike|regexp", capsys.readouterr().out, re.IGNORECASE)
