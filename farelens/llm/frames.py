"""DataFrame conventions shared by the corpus operators.

`doc_id` may be null or non-unique. The document key combines `doc_id` with a hash of the text, so rows that match
on both are the same document, and rows that share only an id are different documents.
"""

from fractions import Fraction
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.sources.scratch import materialize

# Also the document sort key: by id with nulls last, breaking ties by text hash.
DOCUMENT_KEY = f"named_struct('id', coalesce(bigint(doc_id), {2**63 - 1}L), 'text_hash', xxhash64(text))"
BROADCAST_BYTES = 32 << 20


def pack_columns(rows: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with an operator's `working_cols`."""
    return rows.select(F.struct("*").alias("row"), *aliased_columns(**working_cols))


def unpack_columns(rows: DataFrame, **result_cols: Column | str) -> DataFrame:
    """Restore the packed columns and add `result_cols`, overwriting input columns of the same name."""
    temp_col = f"results_{uuid4().hex}"
    unpacked = rows.select(
        "row.*", F.struct(*aliased_columns(**result_cols)).alias(temp_col)
    )
    return unpacked.withColumns(
        {name: F.col(temp_col)[name] for name in result_cols}
    ).drop(temp_col)


def prepare_lookup_table(
    rows: DataFrame, label: str, row_bytes: str = "64"
) -> DataFrame:
    """Materialize a narrow table before joining it to texts, and broadcast it if it is small enough.

    `row_bytes` is a SQL expression for a row's size. Above `BROADCAST_BYTES`, a regular shuffle join is used.
    """
    materialized = materialize(rows, label)
    total_bytes = materialized.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return F.broadcast(materialized) if total_bytes <= BROADCAST_BYTES else materialized


def padded_words_sql(text: str) -> str:
    """Build SQL to split on ASCII whitespace, with an empty string at each end. Faster than regex extraction."""
    return rf"split(concat(' ', {text}, ' '), '\\s+')"


def threshold_to_fraction(threshold: float) -> tuple[int, int]:
    """Convert a similarity threshold to a numerator and denominator, so comparisons avoid rounding errors."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
