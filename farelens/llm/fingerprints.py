"""Order MinHash fingerprints (Marcais et al., 2019), computed with built-in functions and no shuffle.

A text's k-mers are numbered by occurrence, so repeats are distinct elements. Each signature takes the few smallest
elements under its own random permutation, sorts them by position in the text, and hashes that tuple. Two texts thus
match on a signature only if they share those k-mers in the same order, which tracks their edit distance.

All permutations derive from one hash: each starts at a different point on the hash ring. Every such rotation is a
uniformly random permutation, and they can all share a single sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import column, aliased_columns
from farelens.llm.frames import pack_columns, unpack_columns

# A token is a word, split every 24 code points, or one character of the East Asian scripts, which use no spaces.
_TOKEN = r"[^\s\x{2E80}-\x{D7FF}]{1,24}|\S"
_SIGNATURE_HEX_DIGITS = 8
# Each element is packed into a long: its hash in the high 32 bits, its 1-based text position in the low 32.
_LOW_32_MASK = f"{2**32 - 1}L"


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    out: str = "fingerprint",
    k: int = 2,
    tuple_size: int = 2,
    signatures: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Add the fingerprint of the full `text` as column `out`, with eight hex digits per signature.

    A k-mer is `k` consecutive tokens, or fewer at the end of the text. Tokens are case-sensitive and whitespace is
    ignored. Null, empty and blank texts share one fingerprint. The fingerprint depends only on the text, so
    duplicate rows get the same value, and takes O(n log n) time however long or repetitive the text is. All rows
    and columns are preserved, except that an existing column named `out` is overwritten.
    """
    if min(k, tuple_size, signatures) < 1:
        raise ValueError("k, tuple_size and signatures must be at least 1")
    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_TOKEN), 0)
    df = _with_kmer_ring(pack_columns(docs, tokens=tokens), k, seed)

    # When merged into the ring, each permutation's origin sorts immediately before its smallest elements.
    origins = ", ".join(
        f"{(rotation * 2**32 // signatures - 2**31) << 32}L"
        for rotation in range(signatures)
    )
    df = df.withColumn("merged", F.expr(f"sort_array(concat(ring, array({origins})))"))
    ranks = f"transform({_matching_indices_sql('merged', f'e & {_LOW_32_MASK} = 0')}, (i, turn) -> i - turn)"
    smallest = f"transform(sequence(rank, rank + {tuple_size - 1}), i -> get(ring, i % greatest(size(ring), 1)))"
    in_text_order = f"sort_array(transform({smallest}, e -> shiftleft(e, 32) | shiftrightunsigned(e, 32)))"
    signature = f"xxhash64(transform({in_text_order}, e -> e & {_LOW_32_MASK})) & {_LOW_32_MASK}"
    signature_hex = f"lpad(lower(hex({signature})), {_SIGNATURE_HEX_DIGITS}, '0')"
    return unpack_columns(
        df, **{out: f"array_join(transform({ranks}, rank -> {signature_hex}), '')"}
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures in two fingerprints with the same settings; null if either is null."""
    left, right = column(left).cast("binary"), column(right).cast("binary")
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_SIGNATURE_HEX_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _SIGNATURE_HEX_DIGITS)
        == F.substring(right, pos, _SIGNATURE_HEX_DIGITS),
    )
    return F.array_size(matches) / F.array_size(starts)


def _with_kmer_ring(df: DataFrame, k: int, seed: int) -> DataFrame:
    """Replace `tokens` with `ring`, a sorted array of the packed, occurrence-numbered k-mers."""
    hash_args = ", ".join(
        [str(seed), "token", *(f"get(tokens, i + {offset})" for offset in range(1, k))]
    )
    # Sorting groups the occurrences of a k-mer in text order, so each is numbered from the start of its run.
    kmers = f"sort_array(transform(tokens, (token, i) -> xxhash64({hash_args}) & ~{_LOW_32_MASK} | i + 1L))"
    run_starts = _matching_indices_sql(
        "kmers", "i = 0 OR shiftright(e ^ kmers[i - 1], 32) != 0"
    )
    run_length = "coalesce(get(starts, run + 1), size(kmers)) - start"
    run_start_per_kmer = (
        f"flatten(transform(starts, (start, run) -> array_repeat(start, {run_length})))"
    )
    element = f"xxhash64(shiftright(kmers[i], 32), i - start) & ~{_LOW_32_MASK} | coalesce(kmers[i], 0L) & {_LOW_32_MASK}"
    runs = df.select("row", *aliased_columns(kmers=kmers)).select(
        "*", *aliased_columns(starts=run_starts)
    )
    return runs.select(
        "row",
        *aliased_columns(
            ring=f"sort_array(transform({run_start_per_kmer}, (start, i) -> {element}))"
        ),
    )


def _matching_indices_sql(array: str, condition: str) -> str:
    """Build SQL for the indices `i` of the array elements `e` that satisfy `condition`."""
    return f"array_remove(transform({array}, (e, i) -> if({condition}, i, -1)), -1)"
