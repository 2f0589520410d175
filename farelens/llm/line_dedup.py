"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Each line's tokens are sorted from rare to common. Two similar lines must then share a token in their short
prefixes, have similar lengths, and have enough tokens left after the first shared one (Xiao et al., 2008). Parity
bitmaps further bound their difference (Sandes et al., 2017). The filters produce no false negatives, and candidates
that pass them all are verified against the actual words.

By default only built-in functions are used. If executors have NumPy, `line_kernels` is a cheaper equivalent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.llm import line_kernels
from farelens.llm.frames import (
    DOCUMENT_KEY,
    prepare_lookup_table,
    pack_columns,
    padded_words_sql,
    threshold_to_fraction,
    unpack_columns,
)
from farelens.operators.joins import skew_join
from farelens.sources.scratch import materialize

_LINES = r"split(text, '\n')"
_HAS_WORDS = r"line RLIKE '\\S'"
_HAS_OTHER_SPACE = " OR ".join(
    f"contains(line, char({code}))" for code in (9, 11, 12, 13)
)
# Splitting on a single literal character avoids a regex. It only adds empty strings, which are not counted as words.
_WORDS = f"if({_HAS_OTHER_SPACE}, {padded_words_sql('line')}, split(line, ' '))"
_BITS = [f"shiftleft(1L, {bit})" for bit in range(64)]


@dataclass(frozen=True)
class _JaccardBounds:
    """Filter bounds implied by a Jaccard similarity of at least `shared / total`."""

    shared: int
    total: int

    def prefix_length(self, size: str) -> str:
        return f"int({size} * {self.total - self.shared}L div {self.total}) + 1"

    def is_enough(self, overlap: str, sizes: str) -> str:
        return f"{overlap} * {self.shared + self.total}L >= ({sizes}) * {self.shared}L"

    def may_match(self) -> Column:
        """Build the join condition applying the prefix, length, positional and bitmap filters to entries `a` and `b`."""
        length_filter = f"least(a.size, b.size) * {self.total}L >= greatest(a.size, b.size) * {self.shared}L"
        positional_filter = self.is_enough("least(a.rest, b.rest)", "a.size + b.size")
        hamming_distance = (
            "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
        )
        bitmap_filter = self.is_enough(
            f"shiftright(a.size + b.size - ({hamming_distance}), 1)", "a.size + b.size"
        )
        return F.expr(
            f"a.token = b.token AND {length_filter} AND {positional_filter} AND {bitmap_filter}"
        )


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_bits: int = 18,
    use_numpy: bool = False,
) -> DataFrame:
    """Remove lines from `text` whose word set has a Jaccard similarity of at least `threshold` with an earlier line.

    Lines are split on line feeds and words on ASCII whitespace, with no normalisation. Lines are ordered by `doc_id`
    (nulls last, ties broken by text hash) and then by position. An earlier line counts even if it is itself removed
    or is in the same document. Word frequencies are counted in `2 ** rarity_bits` hash buckets; more buckets
    distinguish rare words better. Like `use_numpy`, this affects performance only.

    Every row is returned, with `n_lines` (non-blank input lines) and `n_removed`; these overwrite input columns of
    the same name. Blank lines are preserved, null and empty texts are unchanged, and lines may be of any length. Rows
    with the same `doc_id` and text are one document and all get the same result. Empty input gives empty output.
    """
    jaccard = _JaccardBounds(*threshold_to_fraction(threshold))
    texts = docs.select(*aliased_columns(doc=DOCUMENT_KEY, text="text"))
    if use_numpy:
        word_sets = _deduplicate_word_sets(
            line_kernels.summarise_lines(
                texts, jaccard.shared, jaccard.total, 1 << rarity_bits
            )
        )
        candidates = line_kernels.filter_candidate_entries(
            _explode_prefixes(word_sets), jaccard.shared, jaccard.total
        )
    else:
        word_sets = _deduplicate_word_sets(
            _summarise_lines(texts, jaccard, 1 << rarity_bits)
        )
        candidates = _filter_candidate_entries(_explode_prefixes(word_sets), jaccard)
    unique_sets = word_sets.join(
        _find_duplicate_set_ids(candidates, word_sets, texts, jaccard),
        "set_id",
        "left_anti",
    )

    df = pack_columns(docs, doc=DOCUMENT_KEY).join(
        _first_occurrence_line_numbers(unique_sets, "kept-lines"), "doc", "left"
    )
    df = df.select(
        "row", *aliased_columns(text="row.text", kept="coalesce(line_nos, array())")
    )
    df = df.select("row", "kept", *aliased_columns(lines=_LINES))
    blank_line_nos = f"array_compact(transform(lines, (line, line_no) -> if({_HAS_WORDS}, NULL, line_no)))"
    return unpack_columns(
        df.withColumn("blank", F.expr(blank_line_nos)),
        text=r"array_join(transform(sort_array(concat(kept, blank)), line_no -> lines[line_no]), '\n')",
        n_lines="coalesce(array_size(lines) - array_size(blank), 0)",
        n_removed="coalesce(array_size(lines) - array_size(blank) - size(kept), 0)",
    )


def _first_occurrence_line_numbers(word_sets: DataFrame, label: str) -> DataFrame:
    """Build a per-document lookup table of the line numbers where the word sets first occur."""
    line_numbers = word_sets.groupBy(*aliased_columns(doc="place.doc")).agg(
        *aliased_columns(line_nos="collect_list(place.line_no)")
    )
    return prepare_lookup_table(line_numbers, label, "64 + 4 * size(line_nos)")


def _log_word_frequencies(lines: DataFrame, n_buckets: int) -> Column:
    """Return an array of corpus-wide log word counts, quantised to one byte per hash bucket."""
    words = lines.selectExpr(f"explode({_WORDS}) AS word")
    # Aggregate before the union to avoid building a row for every word.
    observed_counts = words.groupBy(
        *aliased_columns(slot=f"xxhash64(word) & {n_buckets - 1}L")
    ).count()
    padded = observed_counts.union(
        lines.sparkSession.range(n_buckets).selectExpr("id", "1L")
    )
    counts = padded.groupBy("slot").agg(*aliased_columns(count="sum(count)"))
    sorted_entries = (
        "sort_array(collect_list(slot * 128 + least(int(3 * log2(count)), 127)))"
    )
    return counts.selectExpr(
        f"transform({sorted_entries}, entry -> tinyint(entry % 128))"
    ).scalar()


def _summarise_lines(
    texts: DataFrame, jaccard: _JaccardBounds, n_buckets: int
) -> DataFrame:
    """Compute each non-blank line's location (`place`), `digest`, `size`, parity bitmaps and rarest-first `prefix`.

    A token is a word's hash with its log frequency in the high byte, so sorting tokens puts rare words first.
    """
    lines = texts.selectExpr("doc", f"posexplode({_LINES}) AS (line_no, line)").filter(
        _HAS_WORDS
    )
    hashes = "array_remove(array_distinct(transform(words, word -> xxhash64(word))), xxhash64(''))"
    token = f"shiftleft(coalesce(commonness[word & {n_buckets - 1}L], 0L), 56) | shiftrightunsigned(word, 8)"
    parity_template = (
        "aggregate(hashes, 0L, (bits, word) -> bits ^ array({})[word & 127L])"
    )
    hashed = lines.select(
        *aliased_columns(place="struct(doc, line_no)", words=_WORDS)
    ).select("place", *aliased_columns(hashes=hashes))
    summaries = hashed.select(
        "*",
        *aliased_columns(
            size="size(hashes)",
            low_bits=parity_template.format(", ".join(_BITS + ["0L"] * 64)),
            high_bits=parity_template.format(", ".join(["0L"] * 64 + _BITS)),
            commonness=_log_word_frequencies(lines, n_buckets),
        ),
    )
    # A lambda cannot reference a subquery. Spark collapses this projection into the previous one, so the table is not copied per row.
    tokenised = summaries.select(
        "*", *aliased_columns(tokens=f"sort_array(transform(hashes, word -> {token}))")
    ).drop("commonness")
    prefix = f"transform(slice(tokens, 1, {jaccard.prefix_length('size')}), token -> hash(token))"
    return tokenised.select(
        "*", *aliased_columns(digest="xxhash64(tokens)", prefix=prefix)
    )


def _deduplicate_word_sets(summaries: DataFrame) -> DataFrame:
    """Drop exact duplicates and materialize one row per word set, with the `place` of its first occurrence."""
    grouped = summaries.groupBy("digest", "size", "low_bits", "high_bits")
    first_occurrences = grouped.agg(
        *aliased_columns(place="min(place)", prefix="first(prefix)")
    )
    word_sets = first_occurrences.drop("digest").withColumn(
        "set_id", F.monotonically_increasing_id()
    )
    return materialize(word_sets, "line-sets", dictionary=False)


def _explode_prefixes(word_sets: DataFrame) -> DataFrame:
    entries = word_sets.select("*", F.posexplode("prefix").alias("position", "token"))
    return entries.select(
        "token",
        "set_id",
        "size",
        "low_bits",
        "high_bits",
        *aliased_columns(rest="size - position"),
    )


def _filter_candidate_entries(entries: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Keep prefix entries that pass all filters against another entry. The semi join stops at the first match."""
    join_condition = jaccard.may_match() & F.expr("a.set_id != b.set_id")
    return entries.alias("a").join(entries.alias("b"), join_condition, "left_semi")


def _find_duplicate_set_ids(
    candidates: DataFrame,
    word_sets: DataFrame,
    texts: DataFrame,
    jaccard: _JaccardBounds,
) -> DataFrame:
    """Return the `set_id` of every word set that matches an earlier one.

    One match is enough, which avoids an all-pairs join within large clusters of similar lines. Entries are first
    compared with the earliest entry for their token; only sets still unmatched are compared with all earlier entries.
    """
    entries = materialize(
        candidates.join(word_sets.select("set_id", "place"), "set_id"), "line-entries"
    )
    words = materialize(
        _load_set_words(entries.select("set_id", "place").distinct(), texts),
        "line-words",
    )

    earliest_entries = (
        entries.groupBy("token")
        .agg(F.min_by(F.struct("*"), "place").alias("entry"))
        .select("entry.*")
    )
    matched_ids = materialize(
        _verified(_candidate_pairs(entries, earliest_entries, jaccard), words, jaccard),
        "matched-lines",
    )

    pairs = materialize(
        _candidate_pairs(
            entries.join(matched_ids, "set_id", "left_anti"), entries, jaccard
        ),
        "line-pairs",
    )
    paired_ids = prepare_lookup_table(
        pairs.selectExpr("explode(array(set_id, other_id)) AS set_id").distinct(),
        "paired-lines",
    )
    return matched_ids.union(
        _verified(pairs, words.join(paired_ids, "set_id", "left_semi"), jaccard)
    )


def _load_set_words(word_sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Reload the distinct words of each set from its source document."""
    source_docs = texts.join(
        _first_occurrence_line_numbers(word_sets, "wanted-lines"), "doc"
    ).select("doc", "line_nos", *aliased_columns(lines=_LINES))
    lines = source_docs.selectExpr(
        "doc",
        "inline(transform(line_nos, n -> struct(n AS line_no, lines[n] AS line)))",
    )
    distinct_words = f"trim(array_join(array_distinct({_WORDS}), ' '))"
    line_words = lines.select(
        *aliased_columns(place="struct(doc, line_no)", words=distinct_words)
    )
    return line_words.join(word_sets, "place").select("set_id", "words")


def _candidate_pairs(
    later: DataFrame, earlier: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the set pairs where an entry in `later` passes all filters against a preceding entry in `earlier`."""
    joined = later.alias("a").join(
        earlier.alias("b"), jaccard.may_match() & F.expr("b.place < a.place")
    )
    return joined.select(
        *aliased_columns(
            set_id="a.set_id", other_id="b.set_id", sizes="a.size + b.size"
        )
    ).distinct()


def _verified(pairs: DataFrame, words: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Return the `set_id` of candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = skew_join(pairs, words.toDF("other_id", "other_words"), ["other_id"])
    overlap = "size(array_intersect(split(words, ' '), split(other_words, ' ')))"
    return (
        skew_join(pairs, words, ["set_id"])
        .filter(jaccard.is_enough(overlap, "sizes"))
        .select("set_id")
        .distinct()
    )
