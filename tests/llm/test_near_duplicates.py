import random

import numpy as np
import pytest

from farelens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from farelens.llm.set_sketch import SetSketch
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    meets_jaccard_threshold,
    make_edge_case_documents,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_near_duplicates(texts, threshold_percent):
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a in range(len(texts)):
        for b in range(a):
            if meets_jaccard_threshold(
                shingle_sets[a], shingle_sets[b], threshold_percent
            ):
                merged = {components[a], components[b]}
                components = [
                    min(merged) if component in merged else component
                    for component in components
                ]
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]


def sketches(*sets):
    elements = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    offsets = np.cumsum([0, *map(len, sets)])
    return SetSketch().of_sets(
        np.concatenate([elements[list(members)] for members in sets]), offsets
    )


def test_merged_sketches_equal_sketch_of_union():
    first, empty, second, union = sketches(
        range(500), [], range(300, 9000), range(9000)
    )
    assert not empty.any()
    assert (SetSketch.merge(first, second) == union).all()


@pytest.mark.parametrize(
    ("first", "second"),
    [(range(900), range(100, 1000)), (range(3), range(10)), ([1], [2])],
)
def test_joint_estimate_approximates_exact_jaccard(first, second):
    exact_jaccard = len(set(first) & set(second)) / len({*first, *second})
    pair = sketches(first, second)
    estimate, rejection_score = SetSketch().estimate(
        pair[:1], pair[1:], np.array([len(first)]), np.array([len(second)]), 0.8
    )
    assert estimate[0] == pytest.approx(exact_jaccard, abs=0.08)
    assert (rejection_score[0] < 16) == (exact_jaccard >= 0.8)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(0.85),
        SimilarityConfig(0.8, bands=12, band_size=1, block_size=3),
    ],
)
def test_groups_match_all_pairs_comparison(spark, similarity):
    """Successively mutated variants collide in the same LSH buckets, where most edges do not involve the leader."""
    rng = random.Random(1)
    texts = [words(rng, length) for length in (3, 20, 100, 100, 300)]
    for _ in range(200):
        variant = list(rng.choice(texts[:5] if rng.random() < 0.6 else texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            variant[rng.randrange(len(variant))] = words(rng, 1)[0]
        texts.append(variant)
    texts = [
        rng.choice([str.upper, str])(rng.choice(" \n").join(text))
        for text in rng.sample(texts, 200)
    ]
    result = near_duplicate_groups(documents(spark, texts).repartition(3), similarity)
    assert values(result) == brute_force_near_duplicates(
        texts, round(100 * similarity.threshold)
    )


def test_threshold_is_inclusive(spark):
    text = words(random.Random(2), 24)
    docs = documents(spark, [" ".join(text[:21]), " ".join(text), " ".join(text[4:])])
    result = near_duplicate_groups(docs, SimilarityConfig(0.85))
    assert values(result, "n_shingles", "component_id") == [(16, 2), (17, 0), (20, 0)]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    null_id_rows = [(None, 0, None, True), (None, 1, None, True)]
    duplicate_id_rows = [(50, 1, 50, True), (50, 1, 50, True), (50, 2, 50, True)]
    assert (
        values(near_duplicate_groups(docs))
        == null_id_rows
        + brute_force_near_duplicates(EDGE_CASE_TEXTS, 80)
        + duplicate_id_rows
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == values(
        docs.distinct(), "doc_id", "text"
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
