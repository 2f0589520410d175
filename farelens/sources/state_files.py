"""Buy-signal state files: JSON objects mapping `site|origin|destination|flight_date` to the last signalled price."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.columns import evaluate_once, aliased_columns
from farelens.functions.dates import parse_date
from farelens.functions.strict_json import parse_json
from farelens.schemas import SERIES_KEY
from farelens.sources.files import Location
from farelens.sources.tables import create_empty_df, coalesce_small_files
from farelens.sources.uploads import upload_id

_FILE_COLUMNS = ["file", "file_id", "saved_at", "rejected"]
_ENTRIES_SCHEMA = "map<string, string>"
# Matches a JSON number as rendered by Spark. Double overflow yields a quoted infinity without the string prefix.
_NUMBER_PATTERN = r'\A-?\d[\d.eE+-]*\z|(?<=\A")-?Infinity(?="\z)'


def read_state_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the files under `state_dir`, returning one row per entry or per file that is not a single JSON object.

    `problem` holds the validation error and is null for valid entries. `saved_at` is the file's modification
    time. Duplicate keys within a file keep their last value. A missing directory yields an empty DataFrame.
    """
    # Values are parsed as strings, so prefix every JSON string with "s" to distinguish "7" from 7.
    prefixed_json = F.regexp_replace("content", r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1')
    parsed_df = _files(spark, state_dir).withColumn(
        "entries",
        evaluate_once(prefixed_json, lambda text: parse_json(text, _ENTRIES_SCHEMA)),
    )
    files_df = parsed_df.select(
        "*", *aliased_columns(file_id=upload_id("file"), rejected="entries IS NULL")
    )
    exploded_df = files_df.select(*_FILE_COLUMNS, F.posexplode_outer("entries"))
    entries_df = (
        exploded_df.filter("rejected OR key IS NOT NULL")
        .groupBy(*_FILE_COLUMNS, *aliased_columns(key="substr(key, 2)"))
        .agg(
            F.max_by(
                F.regexp_extract("value", _NUMBER_PATTERN, 0).try_cast("double"), "pos"
            ).alias("last_sent_price")
        )
        .withColumn("pieces", F.split("key", r"\|"))
    )
    key_columns = {
        name: F.expr(f"nullif(get(pieces, {index}), '')")
        for index, name in enumerate(SERIES_KEY)
    }
    key_columns["flight_date"] = parse_date(key_columns["flight_date"])
    validation_expr = f"""CASE
        WHEN rejected THEN 'not_a_json_object'
        WHEN size(pieces) != {len(SERIES_KEY)} OR array_contains(pieces, '') OR flight_date IS NULL THEN 'bad_key'
        WHEN last_sent_price IS NULL THEN 'not_a_number'
    END"""
    keyed_df = entries_df.select("*", *aliased_columns(**key_columns))
    return keyed_df.select(
        "file",
        "file_id",
        "saved_at",
        "key",
        *SERIES_KEY,
        "last_sent_price",
        *aliased_columns(problem=validation_expr),
    )


def write_state_files(
    state_df: DataFrame, state_dir: str, entries_per_file: int = 10_000
) -> None:
    """Export the state as files that each hold one JSON object with about `entries_per_file` series."""
    num_files = max(math.ceil(state_df.count() / entries_per_file), 1)
    entry_expr = (
        f"to_json(map(concat_ws('|', {', '.join(SERIES_KEY)}), last_sent_price))"
    )
    entry_json = F.regexp_replace(
        F.expr(entry_expr), r'"(-?)Infinity"\}\z', "$1\\1e999}"
    )
    lines = F.sort_array(F.collect_list(F.regexp_replace(entry_json, r"\A\{|\}\z", "")))
    document = F.concat(
        F.lit("{\n  "), F.array_join(lines, ",\n  "), F.lit("\n}")
    ).alias("document")
    documents_df = state_df.groupBy(
        F.pmod(F.xxhash64(*SERIES_KEY), F.lit(num_files))
    ).agg(document)
    documents_df.select("document").write.option("maxRecordsPerFile", 1).text(state_dir)


def _files(spark: SparkSession, state_dir: str) -> DataFrame:
    if not Location(spark, state_dir).exists():
        return create_empty_df(spark, "file string, saved_at timestamp, content string")
    text_df = spark.read.option("recursiveFileLookup", True).text(
        state_dir, wholetext=True
    )
    columns = aliased_columns(
        file="_metadata.file_path",
        saved_at="_metadata.file_modification_time",
        content="value",
    )
    return coalesce_small_files(text_df, *columns)
