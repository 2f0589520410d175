"""Input and output helpers shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelens.jobs.interchange import adopt_signal_state
from farelens.jobs.log import adopt_log
from farelens.operators.digest import Horizon
from farelens.operators.pages import parse_search_pages, explode_search_entries
from farelens.sources.scratch import new_scratch_path
from farelens.sources.store import Store
from farelens.sources.tables import read_table, ensure_min_partitions, table_path
from farelens.sources.uploads import unpack_uploads


def resolve_output_dir(spark: SparkSession, out: str | None) -> str:
    return out or new_scratch_path(spark, "output")


def create_output_store(spark: SparkSession, out: str | None) -> Store:
    return Store(spark, resolve_output_dir(spark, out))


def read_pages_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_pages"), read_table(
        spark, data_dir, "site_rules"
    )


def load_parsed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored search, with its error or the price and airline text parsed from its page."""
    pages, site_rules = read_pages_and_rules(spark, data_dir)
    return parse_search_pages(ensure_min_partitions(pages), site_rules)


def load_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_search_entries(load_parsed_searches(spark, data_dir))


def create_log_store(spark: SparkSession, data_dir: str, out: str | None) -> Store:
    """Create a store with its log initialized from `price_log`."""
    store = create_output_store(spark, out)
    adopt_log(store, table_path(data_dir, "price_log"))
    return store


def create_collector_store(
    spark: SparkSession, data_dir: str, out: str | None
) -> Store:
    """Create a store initialized from `price_log` and `sent_signals`. Either table may be missing."""
    store = create_log_store(spark, data_dir, out)
    adopt_signal_state(
        store, read_table(spark, data_dir, "sent_signals", missing_ok=True)
    )
    return store


def horizon(spark: SparkSession, data_dir: str, today: date) -> Horizon:
    return Horizon.of(read_table(spark, data_dir, "price_log"), today)


def unpacked(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Extract the files in an uploads table to a scratch directory and return its path."""
    return unpack_uploads(
        read_table(spark, data_dir, table_name), new_scratch_path(spark, table_name)
    )
