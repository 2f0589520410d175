import math
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farelens.llm.sentence_pieces import (
    Segmenter,
    decode_pieces,
    encode_pieces,
    get_segmentation,
)
from tests.helpers import make_df, collect_dicts, values
from tests.llm.corpora import documents, make_edge_case_documents


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def segmenter(piece_model):
    return Segmenter(Path(piece_model).read_bytes())


@pytest.fixture(scope="module")
def piece_scores(library):
    ranks = range(1, len(library) - 258)
    harmonic_sum = sum(1 / rank for rank in ranks)
    return {
        library.id_to_piece(258 + rank): -math.log(rank * harmonic_sum)
        for rank in ranks
    }


def expand_alternatives(encoded):
    yield encoded["score"], encoded["ids"]
    for alternative in encoded["alternatives"]:
        ids = list(encoded["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["at"] : edit["at"] + edit["length"]] = edit["ids"]
        yield alternative["score"], ids


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("thein  éꙮ\n", min_size=1, max_size=11), min_size=1, max_size=3),
    st.integers(1, 8),
)
def test_n_best_segmentations_match_exhaustive_search(
    library, segmenter, piece_scores, texts, n_best
):
    byte_score = min(piece_scores.values()) - 10

    @cache
    def enumerate_scores(suffix):
        if not suffix:
            return [0.0]
        prefixes = [
            (n, piece_scores[suffix[:n]])
            for n in range(1, len(suffix) + 1)
            if suffix[:n] in piece_scores
        ]
        prefixes += (
            []
            if suffix[0] in piece_scores
            else [(1, byte_score * len(suffix[0].encode()))]
        )
        return [
            score + tail_score
            for length, score in prefixes
            for tail_score in enumerate_scores(suffix[length:])
        ]

    for text, encoded in zip(
        texts, segmenter.encode(pa.array(texts), n_best).to_pylist()
    ):
        scores, paths = zip(*expand_alternatives(encoded))
        assert scores == pytest.approx(
            sorted(enumerate_scores(library.normalize(text)), reverse=True)[:n_best]
        )
        segmentations = [library.id_to_piece(ids) for ids in paths]
        assert scores == pytest.approx(
            [
                sum(piece_scores.get(p, byte_score) for p in pieces)
                for pieces in segmentations
            ]
        )
        assert len(set(map(tuple, paths))) == len(paths)
        assert set(library.decode(list(paths))) == {text}


def test_edge_case_segmentations_decode_to_original_text(spark, library, piece_model):
    encoded = encode_pieces(make_edge_case_documents(spark), piece_model, n_best=3)
    derived_columns = {
        "third": get_segmentation(3),
        "back": decode_pieces("ids", piece_model),
    }
    result = collect_dicts(
        encoded.withColumns(derived_columns).withColumn(
            "third_back", decode_pieces("third", piece_model)
        )
    )
    assert len(result) == 15
    for row in result:
        assert row["back"] == library.decode(row["ids"]) == (row["text"] or "")
        has_third_best = len(row["alternatives"]) == 2
        assert has_third_best == any(
            letter in (row["text"] or "") for letter in "aeiox-"
        )
        assert row["third_back"] == (row["text"] if has_third_best else None)
        assert row["third"] == (
            list(expand_alternatives(row))[2][1] if has_third_best else None
        )
        assert (row["round_trip"], row["row"]) == (True, "mine")
    assert encode_pieces(documents(spark, []), piece_model).isEmpty()


def test_text_changed_by_normalisation_does_not_round_trip(segmenter):
    assert segmenter.encode(pa.array(["a▁b", "a b", ""]), 1).field(
        "round_trip"
    ).to_pylist() == [False, True, True]


def test_decode_handles_null_control_and_invalid_ids(spark, library, piece_model):
    word_id, lead_byte_id = library.piece_to_id(["▁word", "<0xC3>"])
    id_lists = [None, [], [1, word_id, 2], [word_id, None, -1], [lead_byte_id]]
    df = make_df(spark, "n int, ids array<int>", list(enumerate(id_lists)))
    result = values(df.select("n", decode_pieces("ids", piece_model).alias("text")))
    assert [text for _, text in result] == [None, "", "word", "word ⁇  ⁇ ", "�"]
