import math
import random
from collections import defaultdict

import pytest

from farelens.llm.mixing import mix_sources, repeat_copies, allocate_budget
from tests.helpers import collect_dicts, values
from tests.llm.corpora import documents, make_edge_case_documents


def test_excess_budget_is_redistributed_until_no_allocation_exceeds_its_cap():
    assert allocate_budget(100, [5, 2, 1, 1, 0], [10, 40, 1000, 0, 1000]) == [
        10,
        40,
        50,
        0,
        0,
    ]
    with pytest.raises(ValueError):
        allocate_budget(1, [-1], [1])


def test_tilted_sampling_rates_meet_targets_and_copies_approximate_them(spark):
    rng = random.Random(3)
    sources = ["B"] * 6 + ["a"] * 150 + ["é"] * 300 + [None] * 200
    docs = documents(
        spark, ["w " * int(rng.lognormvariate(3.5, 1)) for _ in sources], source=sources
    )
    mixed = mix_sources(docs, [5, 2, 1])
    by_source = defaultdict(list)
    for row in collect_dicts(mixed):
        by_source[row["source"]].append(row)

    targets = {source: rows[0]["target"] for source, rows in by_source.items()}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for rows in by_source.values() for row in rows)
    )
    assert {row["copies"] for row in by_source.pop("B")} == {3}
    assert [targets["a"] / 2, targets[None] / 5] == pytest.approx([targets["é"]] * 2)
    for source, rows in by_source.items():
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            targets[source], abs=0.5
        )
        tilts = [
            math.log(row["rate"]) / row["size"] for row in rows if 0 < row["rate"] < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
            for row in rows
        )
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert (
            abs(sampled_size - targets[source]) <= max(row["size"] for row in rows) / 2
        )

    assert values(
        mix_sources(docs.repartition(5), [5, 2, 1]), "doc_id", "copies"
    ) == values(mixed, "doc_id", "copies")
    expected_ids = [
        doc_id
        for doc_id, copies in values(mixed, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert values(repeat_copies(mixed), "doc_id") == expected_ids


def test_edge_case_rows(spark):
    result = collect_dicts(
        mix_sources(make_edge_case_documents(spark), {None: 1.0}, budget=5)
    )
    assert len(result) == 15
    for row in result:
        assert row["size"] == len((row["text"] or "").encode().split())
        assert row["copies"] == (3 if row["source"] is None and row["size"] else 0)
        assert row["row"] == row["a.b"] == "mine"


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input(spark, texts):
    assert values(mix_sources(documents(spark, texts), [1]), "target", "copies") == [
        (0, 0)
    ] * len(texts)
