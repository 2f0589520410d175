from farelens.llm import line_dedup
from farelens.llm.queries import deduplicated_lines
from tests.helpers import values
from tests.llm.corpora import documents


def test_lines_are_deduplicated_without_python_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "line_kernels", None)
    texts = ["a b c d", "  d  c b a e \nnew", "a\tb\x0bc\x0cd\r"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(deduplicated_lines(spark, str(tmp_path)), "doc_id", "text") == [
        (0, "a b c d"),
        (1, "new"),
        (2, ""),
    ]


def test_words_of_resolved_lines_are_not_rejoined(spark, monkeypatch):
    row_counts = []
    original_verified = line_dedup._verified

    def spy_verified(*args):
        *_, words_df, _ = args
        row_counts.append(words_df.count())
        return original_verified(*args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    texts = [f"a b c d e f g h i own{n}" for n in range(20)]
    result = line_dedup.remove_repeated_lines(documents(spark, texts), rarity_bits=10)
    assert values(result, "n_removed") == [0] + [1] * 19
    assert row_counts == [20, 0]
