"""Window computations that stay balanced under data skew.

A window function processes each group in a single task. For small groups, an `Ordering` uses a plain window.
Large groups are range-partitioned into evenly sized blocks, each block is windowed independently, and the
results are combined using one summary row per group and block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.operators.joins import skew_join
from farelens.schemas import SERIES_KEY
from farelens.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.farelens.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Maximum number of large-group keys to broadcast. Above this, all groups are split.
_MAX_LISTED_GROUPS = 50_000
# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split. The setting affects query plans, never results."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


@dataclass(frozen=True)
class RunningAggregate:
    """The cumulative minimum, maximum or sum of a SQL expression, including the current row. Ignores nulls."""

    combine: Literal["min", "max", "sum"]
    value: str
    last_row: int = Window.currentRow

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure within one window partition."""
        return self.summary().over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )

    def summary(self) -> Column:
        """Return the partial aggregate of a block, for use by later blocks."""
        return F.expr(f"{self.combine}({self.value})")

    def carry(self, summary_column: str, block_window: WindowSpec) -> Column:
        """Compute a block's carryover from the summaries of the preceding blocks."""
        return PrecedingAggregate(self.combine, summary_column).over(block_window)

    def resume(
        self, local_value: Column, carryover: Column, row_number: Column
    ) -> Column:
        """Combine a row's block-local value with its block's carryover to get the final value."""
        if self.combine == "sum":
            return F.coalesce(local_value + carryover, local_value, carryover)
        return (F.least if self.combine == "min" else F.greatest)(
            local_value, carryover
        )


@dataclass(frozen=True)
class PrecedingAggregate(RunningAggregate):
    """A `RunningAggregate` that excludes the current row, so it is null on a group's first row."""

    last_row: int = -1


@dataclass(frozen=True)
class Lag:
    """A SQL expression's value `steps` rows back. Blocks carry over their last values in reverse order."""

    value: str
    steps: int = 1

    def over(self, window: WindowSpec) -> Column:
        return F.expr(f"lag({self.value}, {self.steps})").over(window)

    def summary(self) -> Column:
        tail_sql = f"collect_list(struct(_from_end, {self.value} AS value)) FILTER (WHERE _from_end < {self.steps})"
        return F.expr(f"sort_array({tail_sql}).value")

    def carry(self, summary_column: str, block_window: WindowSpec) -> Column:
        return F.flatten(
            F.reverse(
                F.collect_list(summary_column).over(
                    block_window.rowsBetween(-self.steps, -1)
                )
            )
        )

    def resume(
        self, local_value: Column, carryover: Column, row_number: Column
    ) -> Column:
        return F.when(row_number > self.steps, local_value).otherwise(
            F.get(carryover, self.steps - row_number)
        )


Measure = RunningAggregate | Lag
ROW_NUMBER = RunningAggregate("sum", "1")


@dataclass(frozen=True)
class Ordering:
    """A window specification grouped by `keys` and sorted by `order`. Without keys, the whole table is one group.

    `split` means that some group may exceed the group limit. If `long_groups` holds those groups' keys, only
    they incur the cost of splitting.
    """

    keys: Sequence[str]
    order: Sequence[str]
    split: bool
    descending: bool = False
    long_groups: DataFrame | None = None

    @classmethod
    def measured(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        weight: str = "1",
    ) -> "Ordering":
        """Build an ordering for groups no larger than those in `rows`. Reads only the keys and counts them map-side."""
        sizes = rows.groupBy(*keys).agg(*aliased_columns(_size=f"sum({weight})"))
        large_groups = sizes.filter(
            f"_size > {get_group_limit(rows.sparkSession)}"
        ).drop("_size")
        skewed_keys = large_groups.limit(_MAX_LISTED_GROUPS + 1).toArrow()
        if 0 < skewed_keys.num_rows <= _MAX_LISTED_GROUPS:
            return cls(
                keys,
                order,
                split=True,
                long_groups=rows.sparkSession.createDataFrame(
                    skewed_keys, large_groups.schema
                ),
            )
        return cls(keys, order, split=skewed_keys.num_rows > 0)

    @classmethod
    def by_run(cls, log: DataFrame, keys: Sequence[str] = SERIES_KEY) -> "Ordering":
        """Build a time ordering for groups with at most one row per run of `log`, such as a series' checks."""
        if log.agg(F.approx_count_distinct("timestamp_utc", 0.1)).first()[
            0
        ] <= get_group_limit(log.sparkSession):
            return cls(keys, ["timestamp_utc"], split=False)
        return cls.measured(log, keys, ["timestamp_utc"])

    def reversed(self) -> "Ordering":
        return replace(self, descending=not self.descending)

    def ordered_by(self, *order: str) -> "Ordering":
        return replace(self, order=order)

    def scan(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure."""
        if self.long_groups is not None:
            return self.apply(
                rows, lambda subset, ordering: ordering.scan(subset, **measures)
            )
        if self.split:
            return self._scan_blocks(rows, measures)
        window = Window.partitionBy(*self.keys).orderBy(*self._sort(self.order))
        return rows.select(
            "*",
            *aliased_columns(
                **{name: measure.over(window) for name, measure in measures.items()}
            ),
        )

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Ordering"], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step, per-group transform to small and large groups separately, and union the results."""
        if self.long_groups is None:
            return transform(rows, self)

        def transform_subset(how: str, split: bool) -> DataFrame:
            subset = rows.join(
                F.broadcast(self.long_groups), self.long_groups.columns, how
            ).select(*rows.columns)
            return transform(subset, replace(self, split=split, long_groups=None))

        return transform_subset("left_anti", split=False).unionByName(
            transform_subset("left_semi", split=True)
        )

    def join(self, rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
        """Join `rows` to one row per group. Uses a skew join if `split`; otherwise shares the shuffle with `scan`."""
        return (
            skew_join(rows, groups, self.keys, how)
            if self.split
            else rows.join(groups, list(self.keys), how)
        )

    def arrange(self, scanned: DataFrame) -> DataFrame:
        """Sort the output of `scan` for writing, so that each group's rows are contiguous and in order."""
        columns = self._sort([*self.keys, *self.order])
        return (
            scanned.orderBy(*columns)
            if self.split
            else scanned.sortWithinPartitions(*columns)
        )

    def _sort(self, columns: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.descending else F.asc(name) for name in columns]

    def _scan_blocks(self, rows: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        keys = list(self.keys) or ["_table"]
        blocks = self._cut_into_blocks(
            rows, keep_places=any(isinstance(m, Lag) for m in measures.values())
        )
        # Hash partitioning would assign several blocks to some tasks and none to others.
        repartitioned = blocks.repartitionById(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_block"
        )
        # At most one group crosses each block boundary, so the partition count bounds the broadcast size.
        carryover_df = F.broadcast(_compute_block_carryover(blocks, keys, measures))
        joined = repartitioned.join(
            carryover_df,
            (F.col("_block") == F.col("_to")) & (F.struct(*keys) == F.col("_of")),
            "left",
        )

        local_window = Window.partitionBy(*keys, "_block").orderBy(
            *self._sort(self.order)
        )
        local_values = {
            name: measure.over(local_window) for name, measure in measures.items()
        }
        scanned = joined.select(
            "*",
            *aliased_columns(_place=F.row_number().over(local_window), **local_values),
        )
        carryover = F.col("_carried")
        row_number = F.col("_place")
        final_values = {
            name: measure.resume(F.col(name), carryover[name], row_number)
            for name, measure in measures.items()
        }
        return scanned.select(*rows.columns, *aliased_columns(**final_values))

    def _cut_into_blocks(self, rows: DataFrame, keep_places: bool) -> DataFrame:
        """Range-partition into blocks and materialize them, since the bounds are sampled and blocks are read twice."""
        partitioned = rows.repartitionByRange(*self._sort([*self.keys, *self.order]))
        if keep_places:
            reverse_sorted = partitioned.sortWithinPartitions(
                *self.reversed()._sort([*self.keys, *self.order])
            )
            partitioned = reverse_sorted.withColumn(
                "_from_end", F.expr(ROW_INDEX_IN_PARTITION)
            )
        return materialize(
            partitioned.selectExpr(
                "*", "spark_partition_id() AS _block", "0 AS _table"
            ),
            "blocks",
        )


def _compute_block_carryover(
    blocks: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Compute the carryover into each of a group's blocks except the first."""
    summaries = blocks.groupBy(*keys, "_block").agg(
        *aliased_columns(**{name: m.summary() for name, m in measures.items()})
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    carryover = F.struct(
        *aliased_columns(
            **{
                name: measure.carry(name, block_window)
                for name, measure in measures.items()
            }
        )
    )
    output_columns = aliased_columns(
        _to="_block",
        _of=F.struct(*keys),
        _carried=carryover,
        _nth=F.row_number().over(block_window),
    )
    return summaries.select(*output_columns).filter("_nth > 1")
