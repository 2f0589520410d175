import random

import pytest

from farelens.llm.line_dedup import remove_repeated_lines
from tests.helpers import collect_dicts, values
from tests.llm.corpora import (
    documents,
    meets_jaccard_threshold,
    make_edge_case_documents,
    words,
)

pytestmark = pytest.mark.parametrize("use_numpy", [False, True])


def brute_force_line_dedup(texts, threshold_percent):
    seen_word_sets, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            word_set = set(line.split())
            if not any(
                meets_jaccard_threshold(word_set, other, threshold_percent)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(word_set)
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize(("percent", "rarity_bits"), [(80, 10), (50, 2)])
def test_candidate_filters_have_no_false_negatives(
    spark, percent, rarity_bits, use_numpy
):
    rng = random.Random(percent)
    vocabulary = words(rng, 400)
    lines = [
        rng.sample(vocabulary, rng.choice([1, 2, 4, 5, 9, 10, 30, 200]))
        for _ in range(60)
    ]
    for _ in range(500):
        line = [word for word in rng.choice(lines) if rng.random() > 0.1]
        lines.append(line + rng.sample(vocabulary, rng.choice([0, 1, len(line) // 8])))
    rng.shuffle(lines)
    texts = [
        "\n".join(" ".join(line) for line in lines[start : start + 4])
        for start in range(0, len(lines), 4)
    ]

    result = remove_repeated_lines(
        documents(spark, texts).repartition(3), percent / 100, rarity_bits, use_numpy
    )
    assert [
        text for _, text in values(result, "doc_id", "text")
    ] == brute_force_line_dedup(texts, percent)


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(
    spark, use_numpy
):
    texts = ["a b c d", "new\n\na b c d e\nnew", "d c b\ta e f ", "a b c x"]
    result = remove_repeated_lines(
        documents(spark, texts), rarity_bits=4, use_numpy=use_numpy
    )
    assert values(result, "doc_id", "text", "n_lines", "n_removed") == [
        (0, "a b c d", 1, 0),
        (1, "new\n", 3, 2),
        (2, "", 1, 1),
        (3, "a b c x", 1, 0),
    ]


def test_edge_case_rows_are_unchanged(spark, use_numpy):
    docs = make_edge_case_documents(spark)
    result = collect_dicts(
        remove_repeated_lines(docs, rarity_bits=4, use_numpy=use_numpy)
    )
    assert {row.pop("n_removed") for row in result} == {0}
    assert {row.pop("n_lines") for row in result} == {0, 1, 3}
    assert sorted(result, key=str) == sorted(collect_dicts(docs), key=str)


def test_empty_input(spark, use_numpy):
    assert remove_repeated_lines(
        documents(spark, []), rarity_bits=4, use_numpy=use_numpy
    ).isEmpty()
