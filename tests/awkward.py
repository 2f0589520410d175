"""Boundary and malformed rows appended to the sample tables. All rows are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from farelens.schemas import INPUT_TABLES, LOGGED_COLUMNS
from tests.helpers import DEFAULT_SITE_RULE, day, page

NOW = datetime(2025, 3, 10, 6, tzinfo=UTC)
SITES = ["a.example", "b.example", "c.example"]
ROUTES = [
    ("AAA", "BBB"),
    ("BBB", "AAA"),
    ("AAA", "CCC"),
    ("BBB", "CCC"),
    ("CCC", "DDD"),
    ("DDD", "DDD"),
]
WATCHED = ROUTES[:4] * 2
ODD_PRICES = [
    None,
    0.0,
    0.0,
    -3.0,
    -2.9,
    float("nan"),
    float("inf"),
    float("-inf"),
    1000.0,
]
AIRLINES = ["Air A", "air-a", "Air <B> & Co", 'Say "C", \\D', " E\r\nF ", "", None]


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(11)
    series = [
        {
            "site": site,
            "origin": origin,
            "destination": destination,
            "flight_date": day(days_ahead),
        }
        for origin, destination in ROUTES
        for days_ahead in (-4, -1, 0, 2, 3, 5, 6, 14, 20, 21, 34)
        for site in SITES
        if rng.random() < 0.5
    ]
    log = _make_price_log(rng, series)
    edge_case_rows = {
        "price_log": log,
        "search_pages": _make_search_pages(rng, series),
        "later_pages": [],
        "search_errors": _make_search_errors(rng, series),
        "watched_routes": [
            {"priority": n - 9, "origin": a, "destination": b}
            for n, (a, b) in enumerate(WATCHED)
        ],
        "site_rules": [
            {**DEFAULT_SITE_RULE, "site": site, "site_order": -n - 1}
            for n, site in enumerate(SITES[:2])
        ],
        "sent_signals": [{**key, "last_sent_price": 100.0} for key in series[::2]],
        "log_files": _make_log_files(rng, log),
        "state_files": _make_state_files(series),
        "chat_updates": _make_chat_updates(),
    }
    for name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra = pa.Table.from_pylist(edge_case_rows[name], table.schema)
        pq.write_table(pa.concat_tables([table, extra]), target_dir / f"{name}.parquet")


def _run_timestamp(runs_ago):
    """Return a run's timestamp. Runs are six hours apart and include exactly midnight and the digest hour."""
    return NOW - timedelta(hours=6 * runs_ago)


def _make_price_log(rng, series):
    rows = []
    for key in series:
        anomaly_rate = rng.choice([0, 0, 0.1, 0.6])
        base_price = 100.0
        for runs_ago in sorted(
            rng.sample(range(40), rng.choice([1, 5, 6, 12, 30])), reverse=True
        ):
            base_price = rng.choice(
                [base_price] * 4 + [100.0, 95.0, 98.0, 102.0, 105.0, 110.0, 80.0]
            )
            check = {**key, "timestamp_utc": _run_timestamp(runs_ago)}
            arrival_order = -runs_ago + rng.choice([0] * 6 + [1.5, 7.5])
            if rng.random() < 0.15:
                rows.append((arrival_order, {**check, "notes": "no_results"}))
                continue
            for _ in range(rng.choice([1, 1, 2, 3, 9])):
                price = (
                    rng.choice(ODD_PRICES)
                    if rng.random() < anomaly_rate
                    else base_price + rng.choice([0, 0, 5, -6])
                )
                notes = rng.choice([None] * 8 + ["no_results", "mismatch: 1", ""])
                row = {
                    "airline": rng.choice(AIRLINES),
                    "currency": rng.choice(["IRT"] * 6 + [None, "<"]),
                }
                rows.append(
                    (
                        arrival_order + rng.random() * 2,
                        {**check, **row, "price": price, "notes": notes},
                    )
                )
    return [
        {**row, "row_seq": 3 * n - 500}
        for n, (_, row) in enumerate(sorted(rows, key=lambda pair: pair[0]))
    ]


def _make_search_pages(rng, series):
    price_texts = [
        "100",
        "100",
        "95",
        "70",
        "68",
        "66",
        "0",
        "-4",
        " ۶,۰ ",
        "5e1",
        "1_0",
        "call us",
        "",
    ]
    pages = []
    for hours in (-9, 1, 2, 12, 13):
        for key in rng.choices(series, k=50):
            prices = rng.choices(price_texts, k=rng.choice([0, 1, 2, 5]))
            airlines = rng.choices(
                ["Air A", "B &amp; <i>C</i>", "&nbsp;"],
                k=len(prices) + rng.choice([0, 0, 1]),
            )
            error = rng.choice([None] * 9 + [""])
            run = {
                "timestamp_utc": NOW + timedelta(hours=hours),
                "same_day": hours in (2, 13),
            }
            pages.append(
                page(len(pages) - 20, 0, prices, airlines, error=error, **key, **run)
            )
    pages.append(
        page(900, 0, ["1"], error="blocked", timestamp_utc=NOW + timedelta(hours=14))
    )
    return pages + pages[::7]


def _make_search_errors(rng, series):
    messages = [
        "",
        "a.example said 503\ntwice",
        "x1y waited 30s for b.example.",
        "\nlate",
    ]
    failures = [
        {**rng.choice(series), "error": rng.choice(messages)} for _ in range(200)
    ]
    return [
        {**failure, "search_seq": -n - 1, "timestamp_utc": _run_timestamp(n % 24 / 4)}
        for n, failure in enumerate(failures)
    ]


def _make_log_files(rng, log):
    def format_csv_line(row):
        timestamp = row["timestamp_utc"] + timedelta(microseconds=rng.choice([0, 1]))
        return f"{timestamp.isoformat()},{row['site']},{row['origin']},{row['destination']},{row['flight_date']},A,7.5,IRT,"

    contents = [
        "\n".join(
            [
                ",".join(LOGGED_COLUMNS),
                *map(format_csv_line, rng.choices(log[:30], k=25)),
            ]
        )
        for _ in range(3)
    ]
    return [
        {"file_id": -n - 1, "file_name": "../same.csv", "content": text}
        for n, text in enumerate([*contents, ""])
    ]


def _make_state_files(series):
    keys = ["|".join(map(str, key.values())) for key in series[:4]]
    contents = [
        json.dumps(
            {
                keys[0]: 1,
                keys[1]: 2.5,
                keys[2]: "3",
                "a||b|2025-03-01": 4,
                "a|b|c|2025-02-30": 5,
            }
        ),
        f'{{"{keys[0]}": 6, "{keys[3]}": 7, "{keys[3]}": null, " x|Y|z|2025-03-01": -1e2}}',
        f'{{"{keys[1]}": 8}} trailing',
        f'[{{"{keys[1]}": 9}}]',
    ]
    return [
        {"file_id": n - 9, "saved_at": NOW, "content": text}
        for n, text in enumerate(contents)
    ]


def _make_chat_updates():
    command = '{"message": {"chat": {"id": "7000000001"}, "text": "\\u00a0/check\\n"}}'
    timestamps = [
        _run_timestamp(n) + timedelta(microseconds=offset)
        for n in (400, 21, 9, 1, 0, -4, -200)
        for offset in (-1, 0)
    ]
    payloads = [(ts, command) for ts in timestamps] + [
        (NOW, command + "}"),
        (NOW, command[:-1]),
        (NOW, f"[{command}]"),
    ]
    return [
        {"update_id": -n - 1, "received_at": ts, "payload": text}
        for n, (ts, text) in enumerate(payloads)
    ] * 2
