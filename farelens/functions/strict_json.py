"""Strict JSON parsing that accepts only a single complete, standards-compliant document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.columns import evaluate_once, column

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse a document with `schema`, returning null if it is empty, truncated or has trailing content.

    `from_json` alone stops after the first value and returns partial results on error. The text is therefore
    wrapped in an envelope ending with its checksum, which is only read if everything before it parses.
    """
    checksum = F.sha1(column(text))
    envelope = F.concat(
        F.lit('{"values": ['),
        column(text),
        F.lit('], "seal": "'),
        checksum,
        F.lit('"}'),
    )
    parsed = F.from_json(
        envelope, f"values array<{schema}>, seal string", _STANDARD_JSON
    )
    return evaluate_once(
        parsed,
        lambda doc: F.when(
            (doc["seal"] == checksum) & (F.size(doc["values"]) == 1), doc["values"][0]
        ),
    )
