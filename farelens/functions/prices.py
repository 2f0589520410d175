"""Predicates for validating prices and expressions for parsing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.columns import column
from farelens.functions.text import strip

# SQL predicates on a log row. Spark orders NaN above infinity, so the two comparisons also reject NaN,
# and unlike `isnan` they are pushed down into Parquet scans.
IS_OFFER = "(price > double('-inf') AND price < double('inf'))"
IS_POSITIVE_OFFER = "(price > 0 AND price < double('inf'))"
IS_NO_RESULTS = "(notes <=> 'no_results')"
IS_MISMATCH = "coalesce(startswith(notes, 'mismatch:'), false)"

PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

_WHOLE_NUMBER = r"\A[0-9]{1,18}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number, returning null if invalid. A plain cast would also accept `12d` and `NaN`."""
    number = F.regexp_extract(column(text), _DECIMAL, 0).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_price(text: Column | str) -> Column:
    """Parse a displayed price, allowing surrounding whitespace, commas and Latin, Persian or Arabic-Indic digits."""
    normalized = F.translate(
        column(text), PERSIAN_DIGITS + ARABIC_INDIC_DIGITS + ",", "0123456789" * 2
    )
    digits = F.replace(column(text), F.lit(","))
    # Fast path: most prices are integers in Latin digits and need no further normalization.
    return F.when(digits.rlike(_WHOLE_NUMBER), digits.try_cast("double")).otherwise(
        parse_decimal(strip(normalized))
    )
