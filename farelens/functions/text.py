"""Text cleaning and escaping."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.columns import column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return F.btrim(column(text), F.lit(WHITE_SPACE))


def replace_each(
    text: Column | str, replacements: Iterable[tuple[str, Column | str]]
) -> Column:
    """Apply literal replacements in order."""
    result = column(text)
    for old, new in replacements:
        result = F.replace(result, F.lit(old), F.lit(new))
    return result


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML-formatted message."""
    return replace_each(text, [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")])
