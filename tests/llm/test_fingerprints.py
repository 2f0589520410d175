import random
from collections import Counter

import xxhash

from farelens.llm.fingerprints import add_fingerprints, fingerprint_similarity
from tests.helpers import make_df, collect_dicts, values
from tests.llm.corpora import documents, make_edge_case_documents, words


def spark_hash(*parts):
    """Compute Spark's xxhash64 over strings and `(integer, byte_width)` pairs."""
    state = 42
    for part in parts:
        data = (
            part.encode()
            if isinstance(part, str)
            else part[0].to_bytes(part[1], "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def brute_force_fingerprint(text, k, tuple_size, signatures):
    tokens = text.split()
    occurrences = Counter()
    elements = []
    for pos in range(len(tokens)):
        kmer = spark_hash((0, 4), *tokens[pos : pos + k]) >> 32
        elements.append((pos, spark_hash((kmer, 8), (occurrences[kmer], 4)) >> 32))
        occurrences[kmer] += 1
    fingerprint = ""
    for signature_idx in range(signatures):
        ordered = sorted(
            elements,
            key=lambda element: (
                element[1] + 2**31 - signature_idx * 2**32 // signatures
            )
            % 2**32,
        )
        selected = sorted((ordered * tuple_size)[:tuple_size])
        fingerprint += (
            f"{spark_hash(*((value % 2**32, 8) for _, value in selected)) % 2**32:08x}"
        )
    return fingerprint


def test_fingerprints_match_brute_force_order_minhash(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, count, "ab")) for count in (0, 1, 2, 3, 10, 500)] + [
        "x " * 50
    ]
    for k, tuple_size, signatures in [(2, 2, 64), (1, 3, 7)]:
        result = add_fingerprints(
            documents(spark, texts), k=k, tuple_size=tuple_size, signatures=signatures
        )
        expected = [
            brute_force_fingerprint(text, k, tuple_size, signatures) for text in texts
        ]
        assert values(result, "doc_id", "fingerprint") == list(enumerate(expected))


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(5)
    text = words(rng, 1000)
    blocks_reversed = [
        word for start in range(900, -1, -100) for word in text[start : start + 100]
    ]
    edited = [
        text[:prefix_len] + words(rng, 1000 - prefix_len)
        for prefix_len in (1000, 950, 500)
    ]
    variants = [*edited, blocks_reversed, text * 3, words(rng, 999)]
    rows = [
        (n, " ".join(text), " ".join(variant)) for n, variant in enumerate(variants)
    ]
    pairs = make_df(spark, "n int, text string, other string", rows)
    fingerprinted = add_fingerprints(
        add_fingerprints(pairs), text="other", out="second"
    )
    identical, lightly_edited, half_replaced, reordered, repeated, unrelated = (
        score
        for _, score in values(
            fingerprinted.select(
                "n", fingerprint_similarity("fingerprint", "second").alias("near")
            )
        )
    )
    assert 1 == identical > lightly_edited > 0.6 > half_replaced > unrelated == 0
    assert max(reordered, repeated) < 0.3


def test_edge_case_rows(spark):
    result = collect_dicts(
        add_fingerprints(make_edge_case_documents(spark), out="score")
    )
    fingerprints = {(row["text"] or "").strip(): row["score"] for row in result}
    assert len(result) == 15
    assert len(set(fingerprints.values())) == len(fingerprints)
    assert all(
        row["score"] == fingerprints[(row["text"] or "").strip()]
        and row["tokens"] == "mine"
        for row in result
    )
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {512}
    assert add_fingerprints(documents(spark, [])).isEmpty()
