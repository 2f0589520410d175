"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, date, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens import schemas
from farelens.sources.store import Store, Transaction

TODAY = date(2025, 3, 10)
START = datetime(2025, 3, 1, tzinfo=UTC)
DEFAULT_SERIES = {
    "site": "a.example",
    "origin": "AAA",
    "destination": "BBB",
    "flight_date": date(2025, 3, 15),
}
DEFAULT_SITE_RULE = {
    "site": "a.example",
    "site_order": 1,
    "url_template": "https://a.example/{origin}-{destination}?on={date}",
    "price_selector": "p.fare.big",
    "airline_selector": "p.name",
    "currency": "IRT",
}


def at_hour(offset):
    return START + timedelta(hours=offset)


def day(offset):
    return TODAY + timedelta(days=offset)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def offer(hour, price, **changes):
    return {
        **DEFAULT_SERIES,
        "timestamp_utc": at_hour(hour),
        "airline": "Air A",
        "price": price,
        "currency": "IRT",
        **changes,
    }


def empty(hour, **changes):
    return {
        **DEFAULT_SERIES,
        "timestamp_utc": at_hour(hour),
        "notes": "no_results",
        **changes,
    }


def make_price_log(spark, rows):
    """Build a price log DataFrame, assigning `row_seq` in input order."""
    return make_df(
        spark,
        schemas.PRICE_LOG,
        [{"row_seq": row_seq, **row} for row_seq, row in enumerate(rows, 1)],
    )


def page(search_seq, hour, prices, airlines=None, **changes):
    airlines = ["Air A"] * len(prices) if airlines is None else airlines
    html = "".join(f'<p class="name">{name}</p>' for name in airlines)
    html += "".join(f'<p class="fare big">{price}</p>' for price in prices)
    return {
        **DEFAULT_SERIES,
        "search_seq": search_seq,
        "timestamp_utc": at_hour(hour),
        "same_day": False,
        "html": html,
        **changes,
    }


class PatchedStore(Store):
    """A store that overrides transaction methods to inject faults into a job."""

    def __init__(self, store, **overrides):
        super().__init__(store.spark, store.root)
        self._update = type("TamperedUpdate", (Transaction,), overrides)

    def begin(self):
        return self._update(self, self.version())


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, or as sorted values if only one is given."""
    rows = sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns or df.columns))
        ),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables match on the columns of `expected`, ignoring row order and float rounding."""
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    actual_rows, expected_rows = (
        sorted(
            zip(
                *(map(_normalize_value, table[name].to_pylist()) for name in columns),
                strict=True,
            ),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
