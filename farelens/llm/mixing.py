"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), in built-in functions.

Of all document rates that give each source its target number of words, those closest in relative entropy to taking
every document once are `min(max_repeats, exp(tilt * size))`, with one tilt per source. The tilts minimise the convex
dual, whose gradient is each source's surplus of words. Newton's method finds them with one aggregation per step.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.llm.frames import pack_columns, padded_words_sql, unpack_columns
from farelens.sources.scratch import materialize

# The dual has one variable per source, and these are held in memory.
MAX_SOURCES = 100_000
_MAX_STEPS = 200
_TOLERANCE = 1e-6
_PRIORITY_BINS = 4096
_WORD_COUNT = f"bigint(coalesce(array_size({padded_words_sql('text')}) - 2, 0))"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many `copies` of each document the mix takes.

    The sources share `budget` times the corpus' words by `weights`: a mapping, in which a missing source weighs
    nothing, or a sequence that is repeated over the sources in code point order, null last. No target exceeds
    `max_repeats` times its source; the excess is shared among the others. Sources above their natural share
    favour their long documents, and those below it their short ones.

    Every row is returned with `size` (its words), `source_size`, `target`, `rate` and `copies`, which replace input
    columns of the same name. `copies` is the rate rounded up or down so that each source ends within half a
    document of its target, and depends only on the rows and `seed`. A null source is a source. Null, empty and
    blank texts have size 0 and no copies. Rows equal in `doc_id`, source and text all count, and are rounded
    together. No rows give no rows, and more than `MAX_SOURCES` sources are an error.
    """
    draw = f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52}D"
    sized = pack_columns(
        docs, source="struct(string(source) AS name)", size=_WORD_COUNT, draw=draw
    )
    sizes = materialize(sized.drop("row"), "sizes")
    sources = _index_sources(sizes)
    known = sorted(sources.select("number", "source.name", "source_size").collect())
    totals = [source.source_size for source in known]
    if isinstance(weights, Mapping):
        shares = [weights.get(source.name, 0.0) for source in known]
    else:
        shares = [weight for weight, _ in zip(cycle(weights), known)]
    targets = allocate_budget(
        budget * sum(totals), shares, [max_repeats * total for total in totals]
    )

    sizes = sizes.filter("size > 0").join(F.broadcast(sources), "source")
    rate = _sampling_rate(
        _solve_dual_variables(sizes, totals, targets, max_repeats), max_repeats
    )
    cutoffs = _rounding_cutoffs(_with_priority(sizes, rate), targets)
    rated = _with_priority(sized.join(F.broadcast(sources), "source"), rate)
    rounds_up = F.coalesce(
        F.col("priority") <= _lookup_by_source(cutoffs), F.lit(False)
    )
    copies = (F.floor("rate") + rounds_up.cast("int")).cast("int")
    return unpack_columns(
        rated,
        size="size",
        source_size="source_size",
        target=_lookup_by_source(targets),
        rate="rate",
        copies=copies,
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as many times as its `copies` says."""
    return (
        pack_columns(mixed, copies="copies")
        .selectExpr("row", "explode(array_repeat(0, copies))")
        .select("row.*")
    )


def allocate_budget(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Share `total` by weight, stopping each share at its limit and resharing the excess."""
    if (
        total < 0
        or len(weights) != len(limits)
        or not all(0 <= weight < math.inf for weight in weights)
    ):
        raise ValueError(
            "every source needs a finite weight, and neither weights nor the budget may be negative"
        )
    shares = [0.0] * len(weights)
    weight_left = math.fsum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        shares[i] = float(
            min(limits[i], total * weights[i] / max(weight_left, weights[i]))
        )
        total = total - shares[i]
        weight_left = weight_left - weights[i]
    return shares


@dataclass
class _DualVariable:
    """One dual variable, with a bracket around its root that catches Newton steps which overshoot."""

    target: float
    low: float
    high: float
    value: float = 0.0

    def step(self, words: float, curvature: float) -> bool:
        """Move towards the target from a value that yields `words`. False if it is met already."""
        if abs(words - self.target) <= max(0.25, _TOLERANCE * self.target):
            return False
        self.low, self.high = (
            (self.value, self.high) if words < self.target else (self.low, self.value)
        )
        newton = (
            self.value - (words - self.target) / curvature if curvature else math.inf
        )
        self.value = (
            newton if self.low < newton < self.high else (self.low + self.high) / 2
        )
        return True


def _solve_dual_variables(
    sizes: DataFrame, totals: list[int], targets: list[float], max_repeats: int
) -> list[float]:
    tilts = []
    for total, target in zip(totals, targets):
        tilt = _DualVariable(
            target, low=-math.log(8 * total + 8), high=math.log(max_repeats) + 1
        )
        tilt.value = (
            tilt.low
            if target == 0
            else tilt.high if target >= max_repeats * total else 0.0
        )
        tilts.append(tilt)

    cells = materialize(sizes.groupBy("number", "size").count(), "size-counts")
    moments = aliased_columns(
        words="sum(rate * size * count)",
        curvature=f"sum(if(rate < {max_repeats}, rate * size * size * count, 0))",
    )
    for _ in range(_MAX_STEPS):
        values = [tilt.value for tilt in tilts]
        sums = (
            cells.withColumn("rate", _sampling_rate(values, max_repeats))
            .groupBy("number")
            .agg(*moments)
            .collect()
        )
        moved = [tilts[row.number].step(row.words, row.curvature) for row in sums]
        if not any(moved):
            return values
    raise ArithmeticError(f"The mixing rates did not converge in {_MAX_STEPS} steps.")


def _index_sources(sizes: DataFrame) -> DataFrame:
    totals = materialize(
        sizes.groupBy("source").agg(*aliased_columns(source_size="sum(size)")),
        "sources",
    )
    if totals.count() > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing.")
    in_order = (
        "sort_array(collect_list(struct(source.name IS NULL, source, source_size)))"
    )
    numbered = totals.selectExpr(f"posexplode({in_order}) AS (number, entry)")
    return materialize(
        numbered.select("number", "entry.source", "entry.source_size"),
        "numbered-sources",
    )


def _lookup_by_source(values: Sequence[float]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<double>")[F.col("number")]


def _sampling_rate(tilts: Sequence[float], max_repeats: int) -> Column:
    tilted = F.least(
        F.exp(_lookup_by_source(tilts) * F.col("size")), F.lit(float(max_repeats))
    )
    return F.when(F.col("size") > 0, tilted).otherwise(0.0)


def _with_priority(sizes: DataFrame, rate: Column) -> DataFrame:
    """Pareto sampling (Rosen, 1997): rounding up in order of `priority` does so about as often as a rate's fraction."""
    odds = "draw * (1 - rate % 1)"
    priority = F.expr(
        f"if(rate % 1 > 0, {odds} / ({odds} + (1 - draw) * (rate % 1)), NULL)"
    )
    return sizes.withColumn("rate", rate).withColumn("priority", priority)


def _rounding_cutoffs(rated: DataFrame, targets: Sequence[float]) -> list[float]:
    """For each source, the priority up to which documents are rounded up to come nearest to its target.

    Totals per bin of priorities show in which bin the target is reached, so only that one bin is ever sorted.
    """
    binned = rated.withColumn("bin", F.expr(f"int(priority * {_PRIORITY_BINS})"))
    bins = binned.groupBy("number", "bin").agg(
        *aliased_columns(sure="sum(floor(rate) * size)", words="sum(size)")
    )
    source = Window.partitionBy("number")
    bins = bins.withColumn(
        "short", _lookup_by_source(targets) - F.sum("sure").over(source)
    ).filter("bin IS NOT NULL")
    bins = bins.withColumn(
        "short",
        F.col("short") - F.sum("words").over(source.orderBy("bin")) + F.col("words"),
    )
    last_bins = (
        bins.filter("short > 0")
        .groupBy("number")
        .agg(*aliased_columns(bin="max(bin)", short="min(short)"))
    )

    steps = binned.join(F.broadcast(last_bins), ["number", "bin"]).groupBy(
        "number", "bin", "short", "priority"
    )
    steps = steps.agg(*aliased_columns(words="sum(size)")).withColumn(
        "reached", F.sum("words").over(source.orderBy("priority"))
    )
    cutoff = f"max(if(reached - words / 2 <= short, priority, bin / {_PRIORITY_BINS}D - 1e-15))"
    found = dict(steps.groupBy("number").agg(F.expr(cutoff)).collect())
    return [found.get(number, -1.0) for number in range(len(targets))]
