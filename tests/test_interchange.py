"""Tests for CSV logs and JSON state files. The malformed files are synthetic test data."""

import csv
import io
import json
import os
import random

import pytest
from farelens.jobs.tables import LOG
from farelens.schemas import LOGGED_COLUMNS, SENT_SIGNALS
from farelens.sources.state_files import read_state_entries, write_state_files
from tests.helpers import DEFAULT_SERIES, day, empty, make_df, at_hour, values

HEADER = ",".join(LOGGED_COLUMNS)
KEY = "a.example,AAA,BBB,2025-03-15"


def line(hour, price, airline="Air A"):
    return f"{at_hour(hour).isoformat()},{KEY},{airline},{price},IRT,"


def write_files(folder, **contents):
    folder.mkdir()
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (folder / name).write_bytes(content.encode())
        os.utime(folder / name, (1_000 + mtime_offset, 1_000 + mtime_offset))
    return str(folder)


def test_state_round_trips_as_json_objects(spark, tmp_path):
    rows = [('s"\\ی', "AAA", "BBB", day(n), 27405000.5 + n) for n in range(28)]
    rows += [
        ("t", "AAA", "BBB", day(n), sign * float("inf"))
        for n, sign in enumerate((1, -1))
    ]
    write_state_files(
        make_df(spark, SENT_SIGNALS, rows), str(tmp_path / "out"), entries_per_file=10
    )
    json_objects = [
        json.loads(file.read_text()) for file in (tmp_path / "out").glob("part-*")
    ]
    assert len(json_objects) == 3
    merged = {key: price for entries in json_objects for key, price in entries.items()}
    assert merged == {"|".join(map(str, row[:4])): row[4] for row in rows}
    assert (
        values(
            read_state_entries(spark, str(tmp_path / "out")),
            *DEFAULT_SERIES,
            "last_sent_price",
        )
        == rows
    )
