from datetime import UTC, date, datetime

import duckdb
from pyspark.sql import functions as F

from farelens.functions.dates import (
    days_to_departure,
    hours_to_departure,
    jalali_date,
    parse_date,
    parse_timestamp,
    weekday_name,
)
from farelens.functions.messages import format_money
from farelens.functions.prices import parse_price
from farelens.functions.strict_json import parse_json
from farelens.operators.search_plan import dates_between
from tests.helpers import day, make_df, make_price_log, offer, values


def parse_texts(spark, parser, texts):
    return dict(
        values(
            make_df(spark, "text string", [(text,) for text in texts]).withColumn(
                "value", parser("text")
            )
        )
    )


def test_parse_price(spark):
    expected = {
        "27,405,000": 27405000.0,
        "\xa0 ۱۲,۳۰۰\n": 12300.0,
        "٤٥٦": 456.0,
        "0": 0.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "1E3": 1000.0,
        **dict.fromkeys(
            [
                "",
                "call us",
                "1 000",
                "1_000",
                "12d",
                "0x1p3",
                "NaN",
                "inf",
                "1e999",
                "۱٬۰۰۰",
                ".",
            ]
        ),
    }
    assert parse_texts(spark, parse_price, expected) == expected


def test_parse_timestamp_defaults_to_utc(spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    expected = {
        "2025-03-01T12:00:00.000001+00:00": noon.replace(microsecond=1),
        "2025-03-01T12:00:00.5": noon.replace(microsecond=500_000),
        **dict.fromkeys(
            ["2025-03-01T12:00", "2025-03-01 12:00:00Z", "2025-03-01T15:30:00+03:30"],
            noon,
        ),
        **dict.fromkeys(["2025-03-01T07:00:00-0500", "2025-03-01T14:00+02"], noon),
        **dict.fromkeys(
            ["20250301T120000Z", "20250301T1200", "20250301T153000.0+0330"], noon
        ),
        **dict.fromkeys(
            ["20250301", "20250301T12000", "20250301T1200:00", "20250230T120000"]
        ),
        **dict.fromkeys(
            [
                "2025-03-01",
                "yesterday",
                "now",
                "2025-02-30T12:00:00",
                "2025-03-01T25:00:00",
                "12:00:00",
            ]
        ),
    }
    assert parse_texts(spark, parse_timestamp, expected) == expected


def test_parse_date_rejects_invalid_and_incomplete_dates(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025-3-1",
        "2025-03",
        " 2025-03-01",
        "2025-03-01\n",
        "2025-03-01T00:00",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)}
    assert parse_texts(spark, parse_date, expected) == expected


def test_parse_json_requires_single_complete_document(spark):
    invalid_inputs = [
        "",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        '{"a": 1}]}',
    ]
    expected = {
        ' {"a": 1}\n': 1,
        '{"a": 1, "a": 2}': 2,
        **dict.fromkeys(invalid_inputs),
    }
    assert (
        parse_texts(
            spark, lambda text: parse_json(text, "struct<a int>")["a"], expected
        )
        == expected
    )


def test_jalali_dates_match_icu(spark):
    dates_df = spark.range(1).select(
        F.explode(dates_between(date(1990, 1, 1), date(2060, 12, 31))).alias("day")
    )
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET Calendar = 'persian'")
        expected = connection.sql("""
            SELECT d::DATE, printf('%04d-%02d-%02d', year(t), month(t), day(t))
            FROM (SELECT d, to_timestamp(epoch(d)) AS t
                  FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2061-01-01', INTERVAL 1 DAY) r(d))
            ORDER BY 1
        """).fetchall()
    assert dict(expected)[date(2025, 3, 20)] == "1403-12-30"
    assert values(dates_df.withColumn("persian", jalali_date("day"))) == expected


def test_date_range_is_empty_when_start_is_after_end(spark):
    ranges_df = spark.range(1).select(
        dates_between(day(1), day(0)), dates_between(day(0), day(0))
    )
    assert tuple(ranges_df.first()) == ([], [day(0)])


def test_lead_time_is_negative_on_the_day_of_departure(spark):
    log_df = make_price_log(
        spark, [offer(hour, 1, flight_date=date(2025, 3, 3)) for hour in (12, 48.5)]
    )
    lead_times_df = log_df.select(
        hours_to_departure(), days_to_departure(), weekday_name()
    ).toDF("hours", "days", "weekday")
    assert values(lead_times_df) == [(-0.5, 0, "Monday"), (36.0, 2, "Monday")]


def test_money_rounds_half_to_even(spark):
    amounts_df = make_df(spark, "amount double", [(1234566.5,), (999.5,)])
    assert values(amounts_df.withColumn("shown", format_money("amount")), "shown") == [
        "1,000",
        "1,234,566",
    ]
