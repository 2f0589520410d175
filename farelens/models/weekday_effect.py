"""Estimate the effect of departure weekday on fares, controlling for route, site and lead time.

This is a least-squares regression of log prices on four sets of fixed effects. Route cardinality is too high
for one-hot encoding, so route effects are projected out (the Frisch-Waugh-Lovell theorem). That leaves one
coefficient per *level*: a site, a lead day or a weekday. Spark aggregates the normal equations or, if those
would be too large, the matrix-vector products for the conjugate gradient method.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import days_to_departure, weekday_name
from farelens.operators.checks import positive_offers
from farelens.schemas import ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize
from farelens.sources.tables import create_empty_df

_WEEKDAY_PREFIX = "weekday "
# In exact arithmetic, conjugate gradient needs at most one iteration per level.
_STEPS_PER_LEVEL = 10
_RESULT_SCHEMA = "weekday string, offers bigint, price_factor double"


def weekday_effect(log: DataFrame, max_direct_levels: int = 500) -> DataFrame:
    """Return each weekday's price factor, scaled so that the product of the factors is 1."""
    grouped_offers = positive_offers(log).groupBy(
        *SERIES_KEY, days_to_departure().alias("lead")
    )
    levels = F.array(
        F.expr("concat('site ', site)"),
        F.expr("concat('lead ', lead)"),
        F.concat(F.lit(_WEEKDAY_PREFIX), weekday_name()),
    )
    cells = grouped_offers.agg(
        *aliased_columns(offers="count(*)", total="sum(ln(price))")
    )
    cells = materialize(
        cells.select(*ROUTE_KEY, levels.alias("levels"), "offers", "total"), "cells"
    )

    offers_per_level = (
        cells.select(F.explode("levels").alias("level"), "offers")
        .groupBy("level")
        .sum("offers")
    )
    counts = pd.Series(dict(offers_per_level.collect())).sort_index()
    if counts.empty:
        return create_empty_df(log.sparkSession, _RESULT_SCHEMA)
    solve = _solve_directly if len(counts) <= max_direct_levels else _solve_iteratively
    effects = pd.Series(solve(_terms(cells), counts), counts.index)[
        counts.index.str.startswith(_WEEKDAY_PREFIX)
    ]
    result = {
        "weekday": effects.index.str.removeprefix(_WEEKDAY_PREFIX),
        "offers": counts[effects.index],
        "price_factor": np.exp(effects - effects.mean()),
    }
    return log.sparkSession.createDataFrame(pa.table(result), _RESULT_SCHEMA)


def _terms(cells: DataFrame) -> DataFrame:
    """Return sparse vectors over the levels whose weighted outer products sum to the normal equations.

    Each combination of levels contributes a positive term. Each route contributes a negative term that removes its mean.
    """
    combinations = cells.groupBy("levels").agg(
        *aliased_columns(
            shares="array(1D, 1D, 1D)",
            weight="sum(offers)",
            mean="sum(total) / sum(offers)",
        )
    )
    route_levels = cells.select("*", F.explode("levels").alias("level")).groupBy(
        *ROUTE_KEY, "level"
    )
    # After the explode, each offer is counted three times, once per level.
    route_aggs = aliased_columns(
        seen="collect_list(struct(level, offers))",
        size="sum(offers) DIV 3",
        mean="sum(total) / sum(offers)",
    )
    routes = (
        route_levels.agg(*aliased_columns(offers="sum(offers)", total="sum(total)"))
        .groupBy(*ROUTE_KEY)
        .agg(*route_aggs)
    )
    demeaning_cols = aliased_columns(
        levels="seen.level",
        shares="transform(seen.offers, n -> n / size)",
        weight="-size",
    )
    return combinations.unionByName(routes.select(*demeaning_cols, "mean"))


def _solve_directly(terms: DataFrame, counts: pd.Series) -> np.ndarray:
    """Solve the normal equations by eigendecomposition, leaving unidentifiable components at zero."""
    num_levels = len(counts)

    def build_normal_equations(
        batch: pd.DataFrame, entries: pd.DataFrame
    ) -> np.ndarray:
        vectors = np.zeros((len(batch), num_levels))
        vectors[entries["term"], entries["level"]] = entries["share"]
        return (vectors.T * batch["weight"].to_numpy()) @ np.column_stack(
            [vectors, batch["mean"]]
        )

    system = _sum_over_batches(
        terms, counts.index, (num_levels, num_levels + 1), build_normal_equations
    )
    scale = 1 / np.sqrt(counts.to_numpy())
    eigenvalues, eigenvectors = np.linalg.eigh(system[:, :-1] * np.outer(scale, scale))
    is_identifiable = eigenvalues > 1e-11
    basis = eigenvectors[:, is_identifiable]
    return scale * (
        basis @ (basis.T @ (scale * system[:, -1]) / eigenvalues[is_identifiable])
    )


def _solve_iteratively(terms: DataFrame, counts: pd.Series) -> np.ndarray:
    """Solve the same system by conjugate gradient, preconditioned by `counts`, with one pass over `terms` per iteration."""
    terms = materialize(terms, "terms")
    num_levels = len(counts)
    diagonal = counts.to_numpy()

    def matvec(vector: np.ndarray | None) -> np.ndarray:
        """Multiply the normal matrix by `vector`, or return the right-hand side if `vector` is None."""

        def batch_matvec(batch: pd.DataFrame, entries: pd.DataFrame) -> np.ndarray:
            term, level, share = (
                entries[name].to_numpy() for name in ("term", "level", "share")
            )
            values = (
                batch["mean"].to_numpy()
                if vector is None
                else np.bincount(term, share * vector[level])
            )
            return np.bincount(
                level, share * (batch["weight"].to_numpy() * values)[term], num_levels
            )

        return _sum_over_batches(terms, counts.index, (num_levels,), batch_matvec)

    effects = np.zeros(num_levels)
    residual = matvec(None)
    direction = residual / diagonal
    error = residual @ direction
    for _ in range(_STEPS_PER_LEVEL * num_levels + 1):
        if error <= 1e-22 * diagonal.sum():
            return effects
        direction_product = matvec(direction)
        step_size = error / (direction @ direction_product)
        effects = effects + step_size * direction
        residual = residual - step_size * direction_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + direction * error / previous_error
    raise ArithmeticError("The weekday effects did not converge.")


def _sum_over_batches(
    terms: DataFrame,
    levels: pd.Index,
    shape: tuple[int, ...],
    batch_fn: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray],
) -> np.ndarray:
    """Sum `batch_fn(batch, entries)` over batches of terms; `entries` holds the batch's vectors in sparse COO format."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            exploded_levels = batch["levels"].explode()
            shares = np.concatenate(batch["shares"].to_list())
            entries = pd.DataFrame(
                {
                    "term": exploded_levels.index,
                    "level": levels.get_indexer(exploded_levels),
                    "share": shares,
                }
            )
            total += batch_fn(batch, entries)
        yield pd.DataFrame({"place": np.flatnonzero(total), "value": total[total != 0]})

    sums = (
        terms.mapInPandas(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
