"""Convert stored result pages to log rows: extract text, pair prices with airlines and parse the prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.markup import select_texts, selector_pattern
from farelens.functions.prices import parse_price
from farelens.schemas import LOGGED_COLUMNS, SERIES_KEY

# The log's note for a page with unequal numbers of prices and airline names.
MISMATCH_NOTE = "mismatch: %d prices vs %d airline names -- check manually"
UNKNOWN_SITE = "no rule for this site"
SEARCH_COLUMNS = ["search_seq", "timestamp_utc", *SERIES_KEY]
PAGE_ROW_COLUMNS = ["search_seq", "position", *LOGGED_COLUMNS]

# Each precomputed selector pattern adds a branch to the plan. Any others are built per page, with the same results.
_MAX_PREPARED = 128


def with_site_rules(pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Join each page to its site's selectors and currency. Mark the search as failed if the site has no rule."""
    rules = site_rules.select("site", "price_selector", "airline_selector", "currency")
    error = F.coalesce("error", F.when(F.col("price_selector").isNull(), UNKNOWN_SITE))
    return pages.join(rules, "site", "left").withColumn("error", error)


def parse_search_pages(pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return one row per search, with either its `error` or the `prices` and `airlines` text from its page.

    `pairs` is the length of the shorter array. Searches are deduplicated after extraction to avoid shuffling HTML.
    """
    selectors = F.array("price_selector", "airline_selector")
    selectors_df = (
        site_rules.select(F.explode(selectors).alias("selector"))
        .dropna()
        .limit(_MAX_PREPARED)
    )
    patterns = dict(
        selectors_df.select("selector", selector_pattern(F.col("selector"))).collect()
    )
    texts = F.transform(
        selectors, lambda selector: select_texts(F.col("html"), selector, patterns)
    )
    passthrough_columns = [*SEARCH_COLUMNS, "same_day", "error", "currency"]
    extracted = with_site_rules(pages, site_rules).select(
        *passthrough_columns, F.when(F.isnull("error"), texts).alias("texts")
    )
    parsed_columns = aliased_columns(
        prices="texts[0]",
        airlines="texts[1]",
        pairs="if(error IS NULL, least(size(texts[0]), size(texts[1])), 0)",
    )
    return extracted.dropDuplicates(["search_seq"]).select(
        *passthrough_columns, *parsed_columns
    )


def explode_search_entries(searches: DataFrame, *extra_columns: str) -> DataFrame:
    """Zip price and airline texts into one row per pair, with a 1-based `position` and a note if the counts differ.

    A search with no pairs, because it failed or found nothing, has one entry at position 0. Columns named
    in `extra_columns` are passed through.
    """
    page_columns = aliased_columns(
        currency="if(pairs > 0, currency, NULL)",
        notes=f"""CASE
            WHEN pairs = 0 THEN 'no_results'
            WHEN size(prices) != size(airlines) THEN format_string('{MISMATCH_NOTE}', size(prices), size(airlines))
        END""",
        zipped="slice(arrays_zip(prices, airlines), 1, pairs)",
    )
    passthrough_columns = [*SEARCH_COLUMNS, "same_day", "error", *extra_columns]
    pairs = searches.select(*passthrough_columns, *page_columns).select(
        "*", F.posexplode_outer("zipped")
    )
    entry_columns = aliased_columns(
        position="coalesce(pos + 1, 0)", airline="col.airlines", price_text="col.prices"
    )
    return pairs.select(*passthrough_columns, *entry_columns, "currency", "notes")


def raw_offers(entries: DataFrame) -> DataFrame:
    return entries.filter("position > 0")


def log_rows(entries: DataFrame) -> DataFrame:
    """Return a log row for each offer with a parseable price, and a `no_results` row for each empty page.

    A failed search produces no rows. Nor does a page whose prices all fail to parse, since it was not empty.
    """
    parsed_columns = {
        "price": parse_price("price_text"),
        "airline": F.expr("nullif(airline, '')"),
    }
    valid_entries = entries.withColumns(parsed_columns).filter(
        "error IS NULL AND (position = 0 OR price IS NOT NULL)"
    )
    return valid_entries.drop("price_text", "error")
