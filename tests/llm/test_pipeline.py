import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.helpers import make_df, collect_dicts, values
from tests.llm.corpora import documents, make_edge_case_documents, words


def run_pipeline(spark, docs, work_dir):
    docs.write.parquet(str(work_dir / "documents.parquet"))
    make_df(spark, "doc_id bigint, toxic int", [(100, 0), (101, 1)]).write.parquet(
        str(work_dir / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "out"))
    return [
        spark.read.parquet(str(work_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_pipeline_applies_every_stage(spark, piece_model, tmp_path):
    rng = random.Random(10)
    body = words(rng, 120)
    texts = [
        " ".join(body),
        # Synthetic toxic text for this test.
        "what a stupid worthless idiot",
        " ".join(body),
        " ".join(body[1:]) + "\nits own line",
        "\n".join(" ".join(body[start : start + 10]) for start in range(0, 120, 10)),
        *(" ".join(words(rng, 50)) for _ in range(40)),
    ]
    docs = documents(spark, texts, doc_id=range(100, 145), source=["a", "b", "c"] * 15)
    docs = docs.unionByName(make_edge_case_documents(spark), allowMissingColumns=True)
    *filtered, encoded = run_pipeline(spark, docs, tmp_path)

    assert all(tuple(stage.columns) == corpus_pipeline.COLUMNS for stage in filtered)
    ids = [set(values(stage, "doc_id")) for stage in (docs, *filtered)]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        {101},
        {102},
        {104},
    ]
    assert values(filtered[1].filter("doc_id = 103"), "text", "n_chars") == [
        ("its own line", 12)
    ]
    assert values(filtered[2], "doc_id").count(50) == 2
    assert values(filtered[3], "doc_id").count(100) == 3

    tokenizer = SentencePieceProcessor(model_file=piece_model)
    assert sorted(
        tokenizer.decode(row["ids"]) for row in collect_dicts(encoded)
    ) == values(filtered[3], "text")
    assert set(values(encoded, "round_trip")) == {True}


def test_empty_corpus(spark, tmp_path):
    assert all(
        stage.isEmpty() for stage in run_pipeline(spark, documents(spark, []), tmp_path)
    )
