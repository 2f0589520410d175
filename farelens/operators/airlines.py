"""Airline price rankings and fuzzy matching of airline names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.operators.checks import positive_offers
from farelens.operators.components import connected_components
from farelens.operators.joins import skew_join
from farelens.operators.ordering import PrecedingAggregate, Ordering
from farelens.operators.portions import repartition_by_keys
from farelens.schemas import CHECK_KEY, ROUTE_KEY
from farelens.sources.scratch import materialize


def airline_ranking(log: DataFrame) -> DataFrame:
    """Rank each route's airlines by the number of checks in which they had the lowest price."""
    offers = repartition_by_keys(
        positive_offers(log)
        .select(*CHECK_KEY, "airline", "price")
        .dropna(subset=CHECK_KEY)
    )
    airline_lows = offers.groupBy(*CHECK_KEY, "airline").agg(
        *aliased_columns(offers="count(*)", low="min(price)")
    )
    # Window partitions are bounded: a check has one row per airline, regardless of its offer count.
    airline_lows = airline_lows.withColumn(
        "check_low", F.min("low").over(Window.partitionBy(*CHECK_KEY))
    )
    aggs = aliased_columns(
        offers="sum(offers)",
        checks="count(*)",
        wins="count_if(low = check_low)",
        min_price="min(low)",
    )
    airline_stats = (
        airline_lows.where("airline IS NOT NULL")
        .groupBy(*ROUTE_KEY, "airline")
        .agg(*aggs)
    )
    airline_stats = materialize(airline_stats, "airline-records")
    # The number of distinct win counts on a route grows only with the square root of its offers, so groups stay small.
    win_histogram = airline_stats.groupBy(*ROUTE_KEY, "wins").count()
    win_histogram = Ordering(ROUTE_KEY, ["wins"], split=False, descending=True).scan(
        win_histogram, better=PrecedingAggregate("sum", "count")
    )
    ranked = airline_stats.join(win_histogram, [*ROUTE_KEY, "wins"])
    return ranked.select(
        *airline_stats.columns, *aliased_columns(win_rank="coalesce(better, 0) + 1")
    )


def normalise_name(name: Column | str) -> Column:
    """Lower-case a name, strip accents and keep only letters and digits. Uses a UDF because Spark has no NFKD function."""

    @F.pandas_udf("string")
    def normalise(names: pd.Series) -> pd.Series:
        decomposed = (unicodedata.normalize("NFKD", text).lower() for text in names)
        return pd.Series(
            [
                "".join(c for c in text if c.isalpha() or c.isdecimal())
                for text in decomposed
            ],
            dtype=object,
        )

    return normalise(name)


def group_airline_names(log: DataFrame, min_length: int = 6) -> DataFrame:
    """Map each airline spelling to a canonical name, the most frequent spelling in its group.

    Spellings are grouped if their normalised names are equal, or are connected by a chain of single-character
    edits between normalised names of at least `min_length` characters.
    """
    spellings = (
        log.where("airline IS NOT NULL")
        .groupBy("airline")
        .agg(*aliased_columns(log_rows="count(*)"))
    )
    spellings = materialize(
        spellings.withColumn("node", normalise_name("airline")), "spellings"
    )
    fuzzy_candidates = (
        spellings.where(f"length(node) >= {min_length}").select("node").distinct()
    )
    components = connected_components(_single_edit_edges(fuzzy_candidates))
    group_key = (
        "struct(coalesce(root, node) AS folded, if(node = '', airline, '') AS alone)"
    )
    members = spellings.join(components, "node", "left").withColumn(
        "group", F.expr(group_key)
    )
    groups = members.groupBy("group").agg(
        *aliased_columns(
            standard_name="min(struct(-log_rows, airline)).airline",
            group_size="count(*)",
        )
    )
    return skew_join(members, groups, ["group"]).select(
        "airline", "log_rows", "standard_name", "group_size"
    )


def _single_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges that connect all names at edit distance 1, without pairwise comparison.

    Each name generates blocking patterns by substituting or inserting a wildcard at every position. Two names share
    a pattern if and only if they are one edit apart, so each is linked to the minimum name for each of its patterns.
    """
    positions = names.selectExpr("node", "explode(sequence(0, length(node))) AS cut")
    edits = positions.selectExpr(
        "*", "explode(if(cut < length(node), array(0, 1), array(0))) AS covered"
    )
    pattern_hash = "unhex(sha2(concat(left(node, cut), '*', substr(node, cut + covered + 1)), 256))"
    patterns = edits.select(*aliased_columns(a="node", pattern=pattern_hash))
    shared_patterns = (
        patterns.groupBy("pattern")
        .agg(*aliased_columns(b="min(a)", names="count(*)"))
        .where("names > 1")
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it could wrongly choose a broadcast join.
    return patterns.join(shared_patterns.hint("merge"), "pattern").select("a", "b")
