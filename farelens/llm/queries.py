"""Predefined queries, each applying one corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.language_id import add_language, fit_language_model
from farelens.llm.line_dedup import remove_repeated_lines
from farelens.llm.mixing import mix_sources
from farelens.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from farelens.llm.neighbours import nearest_neighbours
from farelens.llm.sentence_pieces import encode_pieces
from farelens.llm.tables import (
    in_fold,
    read_documents,
    read_embeddings,
    read_labels,
    resolve_tokenizer_path,
)
from farelens.llm.token_counts import add_token_counts, read_word_pieces
from farelens.llm.token_files import read_token_files, write_token_files
from farelens.llm.toxicity import ToxicityModel, add_toxicity, fit_toxicity_model
from farelens.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier corpus lines removed."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = add_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    out = out or new_scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), out, tokenizer_path, END_OF_DOCUMENT
    )
    return read_token_files(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and out-of-vocabulary words in each document."""
    vocabulary = read_word_pieces(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    with_counts = add_token_counts(read_documents(spark, data_dir), vocabulary)
    return with_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at a shingle similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus, and flag the held-out rows."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_language_model(docs.filter("NOT held_out"))
    return add_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's top four SentencePiece segmentations and whether the best one decodes to its text."""
    segmented = segment_and_decode(read_documents(spark, data_dir), tokenizer_dir)
    return segmented.select(
        "doc_id", "n_tokens", "ids", "score", "alternatives", "round_trip"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, cycling source weights 5, 2, 1 with a budget equal to the corpus size."""
    mixed = mix_sources(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, budget=1.0, max_repeats=3
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` and the labels in `data_dir`, holding out 20% of the labels for evaluation."""
    return fit_toxicity_model(
        docs, read_labels(docs.sparkSession, data_dir).filter(~in_fold(5, 0))
    )


def segment_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with SentencePiece and record in `round_trip` whether decoding reproduces the text."""
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), n_best=4
    )
    return encoded.withColumn("n_tokens", F.size("ids"))
