"""Approximate maximum inner product search with multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

An extra coordinate maps all vectors onto a sphere, where maximum inner product is minimum Euclidean distance.
Each table hashes a vector to the cells of a few Gaussian projections. A query probes its own buckets and then
perturbed ones, most likely first, and reranks the candidates by exact score. It stops once a vector as close as its
k-th result would have been found with the target probability, so easy queries scan fewer candidates than hard ones.

The vectors are hash-partitioned into shards of bounded size, each with its own tables, and every block of queries is
run against every shard. This keeps every bucket small enough for one task, however many vectors are similar.
"""

import math
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.llm import arrays
from farelens.sources.scratch import materialize

_CELLS_PER_DISTANCE = 3.0


@dataclass(frozen=True)
class LshConfig:
    """LSH index parameters. A shard's cell width is fitted to the neighbour distances of `width_sample` of its vectors."""

    tables: int = 32
    projections: int = 12
    probes_per_table: int = 64
    recall: float = 0.95
    shard_rows: int = 32_768
    width_sample: int = 32
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, in double precision,
    and ties go to the smaller id. A query never matches its own id, and returns all others if there are at most `k`.
    Rows with a null id, and vectors that are null, empty, zero or have a null or non-finite component, are dropped.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Empty input gives empty output.
    """
    vectors = materialize(_valid_vectors(vectors), "vectors")
    queries = materialize(_valid_vectors(queries), "queries")
    num_shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    num_queries = queries.count()
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // num_shards
    num_blocks = max(
        1,
        math.ceil(num_queries / config.shard_rows),
        min(cores_per_shard, num_queries // 256),
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(query_block) and len(shard):
            index = ShardIndex(*_ids_and_matrix(shard.sort_by("vec_id")), k, config)
            for query_id, query in zip(*_ids_and_matrix(query_block)):
                ids, scores = index.search(query, query_id)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(parts) for parts in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned = df.select(
            "*",
            *aliased_columns(
                length="size(embedding)",
                **{partition_col: f"int(pmod(xxhash64(vec_id), {num_partitions}))"},
            ),
        )
        replicated = partitioned.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        return replicated.groupBy("length", "block", "shard")

    cogrouped = group_by_tile(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(group_by_tile(vectors, "shard", num_shards, "block", num_blocks))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    ).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def perturbations(projections: int, probes: int) -> np.ndarray:
    """Return the most likely perturbation sets, as indicator rows over a query's cell boundaries, nearest first."""
    num_boundaries = 2 * projections
    cost = ((np.arange(num_boundaries) + 1) / (num_boundaries + 1)) ** 2
    selected, heap = [()], [(cost[0], (0,))]
    while heap and len(selected) < probes:
        _, crossed = heappop(heap)
        # The i-th nearest and i-th farthest boundaries are opposite sides of one cell, so a probe cannot cross both.
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            selected.append(crossed)
        if crossed[-1] + 1 < num_boundaries:
            for successor in (
                (*crossed[:-1], crossed[-1] + 1),
                (*crossed, crossed[-1] + 1),
            ):
                heappush(heap, (cost[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in crossed for boundary in range(num_boundaries)]
            for crossed in selected
        ],
        float,
    )


class ShardIndex:
    """LSH index over one shard. `ids` must be sorted ascending. `examined` counts the vectors scored so far."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int, config: LshConfig):
        self._ids = ids
        self._matrix = matrix
        self._k = k
        self._hashing = config
        self.examined = 0
        norms = np.linalg.norm(matrix, axis=1)
        self._radius = norms.max()

        sample = matrix[:: math.ceil(len(matrix) / config.width_sample)]
        kth_scores = np.sort(sample @ matrix.T)[
            :, -min(k + 1, len(matrix))
        ] / np.linalg.norm(sample, axis=1)
        self._width = _CELLS_PER_DISTANCE * float(np.median(self._distance(kth_scores)))

        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.projections)
        directions = rng.standard_normal((*shape, matrix.shape[1] + 1)) / self._width
        self._directions = directions[:, :, :-1].reshape(-1, matrix.shape[1])
        self._shifts = rng.random(shape)
        # A bucket key is a random linear combination of cell indices, so crossing a boundary adds a known step to it.
        self._steps = rng.integers(1 << 40, size=shape)
        self._table_keys = rng.integers(1 << 60, size=shape[0])
        self._crossed = perturbations(config.projections, config.probes_per_table).T

        augmented = np.column_stack(
            [matrix / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        projected = (
            augmented @ table.T + shifts
            for table, shifts in zip(directions, self._shifts)
        )
        cells = (np.floor(coords).astype(np.int64) for coords in projected)
        keys = np.concatenate(
            [
                cell @ steps + base
                for cell, steps, base in zip(cells, self._steps, self._table_keys)
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = (order % len(matrix)).astype(np.int32)

    def search(self, query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and scores, scanning the remaining vectors if the probes miss the target recall."""
        norm = np.linalg.norm(query)
        keys, distances = self._probes(query / norm)
        probe_order = np.argsort((distances**2 @ self._crossed).ravel())
        seen = self._ids == query_id
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        num_probed = 0
        while num_probed < len(probe_order):
            probes = probe_order[
                num_probed : max(2 * num_probed, 2 * self._hashing.tables)
            ]
            num_probed += len(probes)
            starts, ends = (
                np.searchsorted(self._keys, keys[probes], side)
                for side in ("left", "right")
            )
            updated_seen = seen.copy()
            updated_seen[
                self._rows.take(arrays.concat_ranges(starts, ends - starts))
            ] = True
            rows, scores = self._rerank(
                query, rows, scores, np.flatnonzero(updated_seen != seen)
            )
            seen = updated_seen
            if len(rows) == self._k:
                sigma = self._distance(scores[-1] / norm) / self._width
                if (
                    self._success(
                        probe_order[:num_probed], distances / sigma, 1 / sigma
                    )
                    >= self._hashing.recall
                ):
                    break
        else:
            rows, scores = self._rerank(query, rows, scores, np.flatnonzero(~seen))
        return self._ids[rows], scores

    def _distance(self, unit_score: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * unit_score / self._radius, 1e-6))

    def _probes(self, unit_query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every probe's bucket key and, per table, the query's distances to its cell boundaries, ascending."""
        cells, fractions = np.divmod(
            (self._directions @ unit_query).reshape(self._shifts.shape) + self._shifts,
            1,
        )
        distances = np.hstack([fractions, 1 - fractions])
        steps = np.hstack([-self._steps, self._steps])
        boundary_order = np.argsort(distances, axis=1)
        base_keys = (cells.astype(np.int64) * self._steps).sum(
            axis=1
        ) + self._table_keys
        keys = base_keys[:, None] + (
            np.take_along_axis(steps, boundary_order, 1) @ self._crossed
        ).astype(np.int64)
        return keys.ravel(), np.take_along_axis(distances, boundary_order, 1)

    def _success(
        self, probes: np.ndarray, distances: np.ndarray, cell_width: float
    ) -> float:
        """Estimate the probability that these probes find a neighbour.

        `distances` and `cell_width` are in standard deviations of the neighbour's projection.
        """
        log_p_same = np.log(
            np.maximum(
                1
                - _normal_survival(distances)
                - _normal_survival(cell_width - distances),
                1e-300,
            )
        )
        log_p_adjacent = np.log(
            np.maximum(
                _normal_survival(distances) - _normal_survival(cell_width + distances),
                1e-300,
            )
        )
        probe_probs = np.exp(
            log_p_same.sum(axis=1, keepdims=True) / 2
            + (log_p_adjacent - log_p_same) @ self._crossed
        )
        table_probs = np.bincount(
            probes // probe_probs.shape[1], probe_probs.ravel()[probes]
        )
        return 1 - np.prod(np.maximum(1 - table_probs, 0))

    def _rerank(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        new_rows: np.ndarray,
    ):
        self.examined += len(new_rows)
        rows = np.concatenate([rows, new_rows])
        scores = np.concatenate(
            [scores, np.einsum("ij,j->i", self._matrix.take(new_rows, axis=0), query)]
        )
        if len(rows) > self._k:
            candidates = np.flatnonzero(
                scores >= np.partition(scores, -self._k)[-self._k]
            )
            rows = rows[candidates]
            scores = scores[candidates]
        top_k = np.lexsort((rows, -scores))[: self._k]
        return rows[top_k], scores[top_k]


def _normal_survival(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal survival function to three decimal places."""
    return 0.5 - 0.5 * np.tanh(0.7978846 * z * (1 + 0.044715 * z * z))


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_embedding_sql = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid = vectors.select(
        *aliased_columns(vec_id="bigint(vec_id)"), "embedding"
    ).filter(f"vec_id IS NOT NULL AND {valid_embedding_sql}")
    return valid.groupBy("vec_id").agg(*aliased_columns(embedding="min(embedding)"))


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)
