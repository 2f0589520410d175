import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from farelens.llm.token_counts import PieceCounter, add_token_counts, read_word_pieces
from tests.helpers import collect_dicts
from tests.llm.corpora import documents, make_edge_case_documents


def make_reference_counter(vocabulary):
    """Build a token counter backed by the `tokenizers` library's quadratic-time WordPiece model."""
    model = WordPiece(
        {piece: n for n, piece in enumerate(["[UNK]", *vocabulary])},
        max_input_chars_per_word=10**9,
    )

    def count_tokens(text):
        pieces = [
            model.tokenize(word.decode()) for word in (text or "").encode().split()
        ]
        unknown_count = sum(word[0].id == 0 for word in pieces)
        return {
            "n_words": len(pieces),
            "n_tokens": sum(map(len, pieces)),
            "n_unknown": unknown_count,
        }

    return count_tokens


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(
        st.builds(
            str.__add__,
            st.sampled_from(["", "##"]),
            st.text("abé", min_size=1, max_size=4),
        ),
        max_size=25,
    ),
    st.lists(st.text("aabbé# \n", max_size=30), min_size=1, max_size=4),
)
def test_automaton_counts_match_greedy_wordpiece(vocabulary, texts):
    actual = PieceCounter(vocabulary).count_texts(pa.array(texts)).to_pylist()
    assert actual == list(map(make_reference_counter(vocabulary), texts))


def test_counts_edge_case_documents_with_real_vocabulary(spark, piece_model):
    vocabulary = read_word_pieces(piece_model)
    reference_counter = make_reference_counter(vocabulary)
    actual = collect_dicts(
        add_token_counts(
            make_edge_case_documents(spark).filter("NOT doc_id <=> 9"), vocabulary
        )
    )
    assert len(actual) == 14
    assert all(
        row == {**row, **reference_counter(row["text"]), "count": "mine"}
        for row in actual
    )
    assert any(row["n_unknown"] for row in actual)


def test_handles_very_long_word_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaab\n")
    vocabulary = read_word_pieces(str(tmp_path / "vocab.txt"))
    assert (
        add_token_counts(documents(spark, ["a" * 10_000 + "b"]), vocabulary)
        .first()
        .n_tokens
        == 9_998
    )
    assert add_token_counts(documents(spark, []), vocabulary).isEmpty()
