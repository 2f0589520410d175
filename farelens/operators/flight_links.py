"""Vectorized `lineage` matching for series that fit in one task, using arrays instead of a window per step."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_ADDED_COLUMNS_SCHEMA = (
    "flight_id bigint, check_no bigint, previous_price double, previous_check bigint, "
    "last_low struct<price double, next_check bigint>"
)
_BATCH_ROWS = 50_000


def with_flight_links(
    offers: DataFrame, near_tolerance: float, rank_tolerance: float
) -> DataFrame:
    """Add each offer's flight ID and previous observation, and link each check's lowest offer to the prior check's.

    Each series must be in a single partition, sorted by time, price and `row_seq`. `first` flags the first offer of
    a series and `lowest` the first of a check. The helpers are nested so executors do not need this package installed.
    """

    def compute_relative_diff(price: np.ndarray, other_price: np.ndarray) -> np.ndarray:
        denominator = np.minimum(np.abs(price), np.abs(other_price))
        with np.errstate(over="ignore"):
            return np.divide(
                np.abs(price - other_price),
                denominator,
                out=np.full(len(denominator), np.inf),
                where=denominator != 0,
            )

    def intersection_mask(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
        """Flag the n-th occurrence of a key if `other_keys` contains it at least n times. Both must be sorted."""
        occurrence_idx = np.arange(len(keys)) - np.searchsorted(keys, keys)
        return occurrence_idx < np.searchsorted(
            other_keys, keys, "right"
        ) - np.searchsorted(other_keys, keys)

    def match_offers(
        observation_id: np.ndarray, price: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the old and new offer indices of each match. Offers must be sorted by observation and price."""
        unique_prices, price_rank = np.unique(price, return_inverse=True)
        new_keys = observation_id * len(unique_prices) + price_rank
        old_keys = new_keys + len(unique_prices)
        exact_old_mask = intersection_mask(old_keys, new_keys)
        exact_new_mask = intersection_mask(new_keys, old_keys)

        old_idx = np.flatnonzero(~exact_old_mask)
        new_idx = np.flatnonzero(~exact_new_mask)
        price_order = np.argsort(
            np.r_[old_keys[old_idx], new_keys[new_idx]], kind="stable"
        )
        merged_idx = np.r_[old_idx, new_idx][price_order]
        is_new = price_order >= len(old_idx)
        transition_id = observation_id[merged_idx] - is_new
        is_candidate_pair = (transition_id[1:] == transition_id[:-1]) & (
            is_new[1:] != is_new[:-1]
        )
        gaps = np.full(len(merged_idx) + 3, np.inf)
        gaps[2:-2] = np.where(
            is_candidate_pair,
            compute_relative_diff(price[merged_idx[1:]], price[merged_idx[:-1]]),
            np.inf,
        )
        is_nearest = (gaps[1:-1] < gaps[:-2]) & (
            gaps[1:-1] <= np.minimum(gaps[2:], near_tolerance)
        )
        is_matched = is_nearest[:-1] | is_nearest[1:]

        old_idx, new_idx = (
            np.flatnonzero(~is_matched & side_mask)[::-1]
            for side_mask in (~is_new, is_new)
        )
        old_idx, new_idx = (
            old_idx[
                intersection_mask(-transition_id[old_idx], -transition_id[new_idx])
            ],
            new_idx[
                intersection_mask(-transition_id[new_idx], -transition_id[old_idx])
            ],
        )
        is_matched[old_idx] = is_matched[new_idx] = (
            compute_relative_diff(
                price[merged_idx[old_idx]], price[merged_idx[new_idx]]
            )
            <= rank_tolerance
        )
        return (
            np.r_[np.flatnonzero(exact_old_mask), merged_idx[is_matched & ~is_new]],
            np.r_[np.flatnonzero(exact_new_mask), merged_idx[is_matched & is_new]],
        )

    def add_link_columns(table: pa.Table) -> list[pa.RecordBatch]:
        is_first, is_lowest, price = (
            table[name].to_numpy() for name in ("first", "lowest", "price")
        )
        encoded_airlines = (
            table["airline"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        series_id = np.cumsum(is_first)
        check_no = np.cumsum(is_lowest)
        row_idx = np.arange(len(table))
        airline_key = (
            series_id * len(encoded_airlines.dictionary)
            + encoded_airlines.indices.to_numpy()
        )
        order = np.argsort(airline_key, kind="stable")
        # Skip an ID between airlines so that only observations of the same airline have consecutive IDs.
        id_increments = np.where(
            np.diff(airline_key[order]) != 0, 2, np.diff(check_no[order]) != 0
        )
        old_idx, new_idx = (
            order[indices]
            for indices in match_offers(
                np.r_[0, np.cumsum(id_increments)], price[order]
            )
        )

        prev_idx = row_idx.copy()
        next_idx = row_idx.copy()
        prev_low_idx = row_idx.copy()
        prev_idx[new_idx], next_idx[old_idx] = old_idx, new_idx
        root_idx = prev_idx
        while not np.array_equal(root_idx, ancestor_idx := root_idx[root_idx]):
            root_idx = ancestor_idx
        low_idx = np.flatnonzero(is_lowest)
        prev_low_idx[low_idx[1:]] = low_idx[:-1]
        no_prev_low = (prev_low_idx == row_idx) | (series_id[prev_low_idx] != series_id)
        last_low_fields = [
            pa.array(price[prev_low_idx], mask=no_prev_low),
            pa.array(check_no[next_idx], mask=next_idx == row_idx).take(prev_low_idx),
        ]
        link_columns = {
            "flight_id": table["row_seq"].take(root_idx),
            "check_no": pa.array(check_no),
            "previous_price": pa.array(price[prev_idx], mask=prev_idx == row_idx),
            "previous_check": pa.array(check_no[prev_idx], mask=prev_idx == row_idx),
            "last_low": pa.StructArray.from_arrays(
                last_low_fields, ["price", "next_check"]
            ),
        }
        return (
            pa.table({name: table[name] for name in table.column_names} | link_columns)
            .combine_chunks()
            .to_batches()
        )

    def process_complete_series(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            series_starts = np.flatnonzero(
                batch["first"].to_numpy(zero_copy_only=False)
            )
            if len(series_starts) and sum(map(len, buffer)) >= _BATCH_ROWS:
                yield from add_link_columns(
                    pa.Table.from_batches([*buffer, batch.slice(0, series_starts[-1])])
                )
                buffer = [batch.slice(series_starts[-1])]
            elif len(batch):
                buffer.append(batch)
        if buffer:
            yield from add_link_columns(pa.Table.from_batches(buffer))

    return offers.mapInArrow(
        process_complete_series, f"{offers.schema.toDDL()}, {_ADDED_COLUMNS_SCHEMA}"
    )
