"""Build a training corpus from raw documents: filter, deduplicate, balance the sources and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages but the last return
exactly the columns of `documents`. Nulls in any column, empty or very long texts, duplicate rows and an empty
table are all valid input; each stage documents how it handles them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.line_dedup import remove_repeated_lines
from farelens.llm.mixing import mix_sources, repeat_copies
from farelens.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from farelens.llm.queries import (
    SOURCE_WEIGHTS,
    segment_and_decode,
    train_toxicity_model,
)
from farelens.llm.tables import read_documents
from farelens.llm.toxicity import add_toxicity
from farelens.sources.scratch import new_scratch_path, scratch_scope
from farelens.sources.tables import write_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and duplicate rows get the same result."""
    return (
        add_toxicity(docs, train_toxicity_model(docs, sf_dir))
        .filter("predicted = 0")
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and drop documents with no lines left.

    `n_chars` is recomputed for modified texts. Texts that had no words are kept, and duplicate rows get the same result.
    """
    deduped = remove_repeated_lines(docs.select(*COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return deduped.withColumn(
        "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
    ).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and drop duplicate rows.

    Texts without words belong to no cluster and are kept.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match source weights of 5, 2, 1, assigned in turn.

    Copies keep their `doc_id`. A null source is treated as its own source, and texts without words are dropped.
    """
    return repeat_copies(mix_sources(docs.select(*COLUMNS), SOURCE_WEIGHTS)).select(
        *COLUMNS
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best segmentations and a round-trip decoding check. Rows without text get no ids."""
    return segment_and_decode(docs.select(*COLUMNS)).drop("text")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each output to `out` or scratch space and reading it back for the next."""
    out = out or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{out}/{name}")
    return docs
