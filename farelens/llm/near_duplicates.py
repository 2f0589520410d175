"""Group near-duplicate documents by word shingle similarity, using LSH banding of SetSketch registers.

Sets that match on a whole band of registers share a bucket. Two members of a bucket are a candidate pair unless their
joint likelihood rules out the similarity threshold, and candidates are verified on their full shingle sets.

A bucket is never exploded into all its pairs. Exact duplicates are collapsed into one set up front. Each member is
first compared with its bucket's leader, which resolves a large cluster of near duplicates in linear time. Members left
outside the leader's group are then compared with all the others, in tiles of bounded size. Pairs are generated only
inside a tile's task, which emits just the spanning edges needed to connect its members.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.llm import arrays
from farelens.llm.frames import (
    DOCUMENT_KEY,
    prepare_lookup_table,
    pack_columns,
    threshold_to_fraction,
)
from farelens.llm.set_sketch import SetSketch
from farelens.operators.components import connected_components
from farelens.operators.joins import skew_join
from farelens.sources.scratch import materialize

# A true match exceeds this log-likelihood gap with a probability of about 1e-8.
_MAX_LOG_LIKELIHOOD_GAP = 16.0
# A text takes one extra slot in its block for every this many shingles.
_SHINGLES_PER_SLOT = 1000
_PAIR_BATCH_SIZE = 4096
_TILE_ENTRY_COLUMNS = ["tile", "band", "side", "root", "node"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity J shares no band with probability `(1 - J ** band_size) ** bands`: by default
    6e-5 at 0.8 and 3e-7 at 0.85. A tile holds two blocks of a bucket, each of about `block_size` members, or fewer
    if their texts are long.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_size: int = 512

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_size)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a group of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and `kept` (whether
    the row has that id).

    Words are split on ASCII whitespace, with A-Z lower-cased. A text's set holds the 64-bit hashes of all its
    shingles; a text shorter than a shingle counts as one shingle. Null, empty and blank texts have empty sets and
    match nothing. Duplicate rows each produce an output row. A row with a null id gets its group's id, or is kept if
    the group has none. Other input columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_groups(docs, config)
    return grouped.select(
        "doc_id",
        "n_shingles",
        *aliased_columns(component_id="head.doc_id", kept="doc_id <=> head.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row of each of the `near_duplicate_groups`, with all its columns.

    The row with the minimum id is kept. Ties are broken by a hash of the text and then of the whole row.
    """
    representatives = (
        _assign_groups(docs, config).filter("doc = head.doc").groupBy("doc").count()
    )
    representatives = prepare_lookup_table(representatives, "group-heads", "48")
    deduplicated = pack_columns(docs, doc=DOCUMENT_KEY).join(representatives, "doc")
    if not representatives.filter("count > 1").isEmpty():
        resolved_ties = (
            deduplicated.filter("count > 1")
            .groupBy("doc")
            .agg(*aliased_columns(row="min_by(row, xxhash64(to_json(row)))"))
        )
        deduplicated = (
            deduplicated.filter("count = 1").select("doc", "row").union(resolved_ties)
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    data, starts, lengths, offsets = arrays.find_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    # Zero-pad between texts so that a short text still yields one full shingle.
    text_starts = offsets[:-1] + np.arange(len(texts)) * width
    word_hashes = np.zeros(len(starts) + (len(texts) + 1) * width, np.uint64)
    word_hashes[arrays.concat_ranges(text_starts, word_counts)] = arrays.hash_spans(
        data, starts, lengths
    )
    shingles = np.zeros(len(word_hashes) - width, np.uint64)
    for shift in range(width):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[shift : shift - width]
        )
    shingles = arrays.mix64(shingles)
    text_ends = text_starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sets = [
        arrays.sorted_distinct(shingles[start:end])
        for start, end in zip(text_starts.tolist(), text_ends.tolist())
    ]
    return np.concatenate(sets), arrays.lengths_to_offsets(
        [len(hashes) for hashes in sets]
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc` key with its group's representative, `head`."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        registers = pa.array(
            [row.tobytes() for row in config.sketch.of_sets(shingles, offsets)],
            pa.binary(),
        )
        columns = [
            np.diff(offsets),
            np.diff(prefix_sums[offsets]).view(np.int64),
            registers,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "checksum", "registers"]
        )

    summary = arrays.apply_text_udf(
        sketch_texts, "n_shingles bigint, checksum bigint, registers binary", 1 << 20
    )
    sketches = docs.select(
        *aliased_columns(doc_id="bigint(doc_id)", doc=DOCUMENT_KEY, summary=summary)
    )
    sketches = materialize(sketches.select("doc_id", "doc", "summary.*"), "sketches")
    sketches = sketches.withColumn(
        "digest", F.expr("struct(checksum, xxhash64(registers) AS sketch)")
    )

    sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    sets = sets.agg(*aliased_columns(head="min(struct(doc, doc_id))")).withColumn(
        "node", F.monotonically_increasing_id()
    )
    sets = materialize(sets, "shingle-sets")

    non_leaders = materialize(_non_leader_members(sets, config), "bucket-followers")
    leader_edges = _find_edges(
        _build_leader_tiles(non_leaders, config), sets, docs, config
    )
    remaining_edges = _find_edges(
        _build_remaining_tiles(non_leaders, leader_edges, config), sets, docs, config
    )
    components = connected_components(leader_edges.union(remaining_edges)).toDF(
        "head", "root"
    )

    representatives = sets.join(components, "head", "left").select(
        "digest", *aliased_columns(head="coalesce(root, head)")
    )
    grouped = skew_join(sketches, representatives, ["digest"], "left")
    return grouped.select(
        "doc_id",
        "doc",
        "n_shingles",
        *aliased_columns(head="coalesce(head, struct(doc, doc_id))"),
    )


def _non_leader_members(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each `bucket` except its `leader`, the member with the minimum node id."""
    band_bytes = 2 * config.band_size
    bucket_sql = (
        f"xxhash64(band, substr(registers, band * {band_bytes} + 1, {band_bytes}))"
    )
    banded = sets.selectExpr("*", f"explode(sequence(0, {config.bands - 1})) AS band")
    members = banded.select(
        "node", "n_shingles", "band", *aliased_columns(bucket=bucket_sql)
    )
    leaders = (
        members.groupBy("bucket")
        .agg(*aliased_columns(leader="min(node)", size="count(*)"))
        .filter("size > 1")
        .drop("size")
    )
    return members.join(
        prepare_lookup_table(leaders, "bucket-leaders", "32"), "bucket"
    ).filter("node != leader")


def _build_leader_tiles(non_leaders: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each leader with its buckets' other members, split into bounded node id ranges."""
    tile_sql = f"format_string('%x %x', leader, node div {math.ceil(config.block_size / 2)}) AS tile"
    entries = non_leaders.selectExpr(
        tile_sql, "stack(2, leader, -1, node, 1) AS (node, side)"
    ).distinct()
    return entries.select("*", *aliased_columns(band="0", root="node"))


def _build_remaining_tiles(
    non_leaders: DataFrame, leader_edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each `loose` member once with every other non-leader in its bucket.

    A node's `root` is the smallest leader it has an edge to. A member is `loose` if its root differs from its leader's.
    """
    roots = leader_edges.groupBy(*aliased_columns(node="node_b")).agg(
        *aliased_columns(root="min(node_a)")
    )
    roots = prepare_lookup_table(roots, "roots", "32")
    members = non_leaders.join(roots, "node", "left").join(
        roots.toDF("leader", "leader_root"), "leader", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "node"))
    members = members.withColumn(
        "loose", F.expr("root != coalesce(leader_root, leader)")
    )

    def block_count_sql(condition: str) -> str:
        return f"int(ceil(sum(if({condition}, 1 + n_shingles div {_SHINGLES_PER_SLOT}, 0)) / {config.block_size}))"

    aggregates = aliased_columns(
        loose_blocks=block_count_sql("loose"),
        tied_blocks=block_count_sql("NOT loose"),
        mixed="min(root) < max(root)",
    )
    buckets = members.groupBy("bucket").agg(*aggregates).filter("mixed")
    block_sql = "if(loose, pmod(hash(node), loose_blocks), loose_blocks + pmod(hash(node), tied_blocks)) AS block"
    partners_sql = (
        "explode(sequence(0, loose_blocks + if(loose, tied_blocks, 0) - 1)) AS partner"
    )
    tile_sql = "format_string('%x %x %x', bucket, least(block, partner), greatest(block, partner))"
    entries = skew_join(members, buckets, ["bucket"]).selectExpr(
        "*", block_sql, partners_sql
    )
    return entries.select(
        "*", *aliased_columns(tile=tile_sql, side="int(sign(block - partner))")
    )


def _find_edges(
    entries: DataFrame, sets: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the near-duplicate edges within tiles, as representatives `a` and `b` and as nodes `node_a` < `node_b`.

    Runs in two passes: the first selects candidates by their sketches, and the second joins in the texts of only
    those candidates to verify them.
    """
    sketched = skew_join(
        entries.select(*_TILE_ENTRY_COLUMNS),
        sets.select("node", "head", "n_shingles", "registers"),
        ["node"],
    )
    candidate_schema = sketched.select(*_TILE_ENTRY_COLUMNS, "head").schema
    head_type = sets.schema["head"].dataType.simpleString()

    def filter_candidates(tiles: pa.RecordBatch) -> pa.RecordBatch:
        registers = (
            arrays.to_byte_buffers(tiles["registers"])[0]
            .view("<u2")
            .reshape(len(tiles), -1)
        )
        is_candidate = np.zeros(len(tiles), bool)
        for a, b in _candidate_pairs(
            tiles, registers, tiles["n_shingles"].to_numpy(), config
        ):
            is_candidate[a] = is_candidate[b] = True
        return tiles.select([*_TILE_ENTRY_COLUMNS, "head"]).filter(is_candidate)

    candidates = prepare_lookup_table(
        _map_tiles(sketched, filter_candidates, candidate_schema.simpleString()),
        "candidate-seats",
        "160",
    )
    texts = docs.select(
        arrays.clean_text().alias("text"), *aliased_columns(doc=DOCUMENT_KEY)
    )
    candidate_texts = texts.join(candidates, F.expr("doc = head.doc")).dropDuplicates(
        ["tile", "node"]
    )
    edge_schema = f"a {head_type}, b {head_type}, node_a bigint, node_b bigint"
    return materialize(
        _map_tiles(
            candidate_texts,
            lambda tiles: _verify_spanning_edges(tiles, config),
            edge_schema,
        ),
        "links",
    )


def _map_tiles(
    entries: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a function to batches of whole tiles, each ordered by node."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = pc.index(rows["tile"], rows["tile"][-1]).as_py()
            if last_tile_start:
                yield func(rows[:last_tile_start])
            pending = [rows[last_tile_start:]]
        yield from map(func, pending)

    return arrays.map_batches(
        entries.repartition("tile").sortWithinPartitions("tile", "node"),
        process_partition,
        schema,
    )


def _verify_spanning_edges(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, using union-find to skip pairs that are already connected."""
    texts = tiles["text"]
    chunks = [
        shingle_sets(texts[text_slice], config.shingle_words)
        for text_slice in arrays.slice_texts(texts, 1 << 20)
    ]
    registers = np.vstack([config.sketch.of_sets(*chunk) for chunk in chunks])
    sets = [
        hashes
        for shingles, offsets in chunks
        for hashes in np.split(shingles, offsets[1:-1])
    ]
    numerator, denominator = threshold_to_fraction(config.threshold)
    roots = list(zip(tiles["tile"].to_pylist(), tiles["root"].to_pylist()))
    parents = {}
    edges = []

    def find_root(entry: int) -> tuple[str, int]:
        while roots[entry] in parents:
            roots[entry] = parents[roots[entry]]
        return roots[entry]

    for left_indices, right_indices in _candidate_pairs(
        tiles, registers, np.array([len(hashes) for hashes in sets]), config
    ):
        for a, b in zip(left_indices.tolist(), right_indices.tolist()):
            if find_root(a) != find_root(b):
                overlap = np.count_nonzero(
                    sets[a].take(sets[a].searchsorted(sets[b]), mode="clip") == sets[b]
                )
                if (
                    overlap * (numerator + denominator)
                    >= (len(sets[a]) + len(sets[b])) * numerator
                ):
                    parents[max(roots[a], roots[b])] = min(roots[a], roots[b])
                    edges.append((a, b))
    a, b = (
        tiles.select(["head", "node"]).take(endpoints.copy())
        for endpoints in np.array(edges, np.int64).reshape(-1, 2).T
    )
    return pa.record_batch(
        {"a": a["head"], "b": b["head"], "node_a": a["node"], "node_b": b["node"]}
    )


def _candidate_pairs(
    tiles: pa.RecordBatch,
    registers: np.ndarray,
    sizes: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of tile entries whose joint likelihood does not rule out the similarity threshold."""
    bands = registers.reshape(len(tiles), config.bands, config.band_size)
    hash_multipliers = arrays.mix64(np.arange(1, config.band_size + 1, dtype=np.uint64))
    for a, b in _enumerate_tile_pairs(tiles, bands @ hash_multipliers):
        _, likelihood_gap = config.sketch.estimate(
            registers[a], registers[b], sizes[a], sizes[b], config.threshold
        )
        yield a[likelihood_gap <= _MAX_LOG_LIKELIHOOD_GAP], b[
            likelihood_gap <= _MAX_LOG_LIKELIHOOD_GAP
        ]


def _enumerate_tile_pairs(
    tiles: pa.RecordBatch, band_keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of pairs across each tile's two sides, skipping those that share a root or an earlier band."""
    band, side, root = (tiles[name].to_numpy() for name in ("band", "side", "root"))
    tile_ends = pc.run_end_encode(tiles["tile"]).run_ends.to_numpy()
    tile_ends = np.repeat(tile_ends, np.diff(tile_ends, prepend=0))
    pairs = np.zeros((2, 0), np.int64)
    active = np.arange(len(tiles))
    offset = 1
    while len(active := active[active + offset < tile_ends[active]]):
        a = active[
            (root[active] != root[active + offset])
            & (side[active] == -side[active + offset])
        ]
        a = a[(band_keys[a] == band_keys[a + offset]).argmax(axis=1) >= band[a]]
        pairs = np.hstack([pairs, [a, a + offset]])
        offset = offset + 1
        while pairs.shape[1] >= _PAIR_BATCH_SIZE:
            yield pairs[:, :_PAIR_BATCH_SIZE]
            pairs = pairs[:, _PAIR_BATCH_SIZE:]
    yield pairs
