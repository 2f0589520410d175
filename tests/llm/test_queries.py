"""Tests for the predefined corpus queries against the sample tables."""

import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from farelens.llm import line_dedup, queries, queries_sql
from farelens.llm.fingerprints import add_fingerprints
from farelens.llm.tables import read_documents
from tests.helpers import assert_tables_equal


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


def run_sql_on_documents(tables_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tables_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def assign_folds(doc_ids, n_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in doc_ids])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES, id="lines"
        ),
        pytest.param(
            queries.near_duplicate_components,
            queries_sql.NEAR_DUPLICATE_COMPONENTS,
            id="near-duplicates",
        ),
        pytest.param(queries.source_mix, queries_sql.SOURCE_SIZES, id="sizes"),
    ],
)
def test_query_matches_sql(spark, folder, query, sql):
    assert_tables_equal(
        query(spark, folder).toArrow(), run_sql_on_documents(folder, sql)
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, folder, capsys):
    add_fingerprints(read_documents(spark, folder)).select("fingerprint").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan)
    assert "ReadSchema: struct<text:string>" in plan


def test_native_line_summaries_look_up_word_counts_without_copying(
    spark, folder, capsys
):
    texts = read_documents(spark, folder).selectExpr("doc_id AS doc", "text")
    line_dedup._summarise_lines(texts, line_dedup._JaccardBounds(4, 5), 16).explain()
    assert not re.search("AS commonness|Python|Arrow", capsys.readouterr().out)


def test_toxicity_on_held_out_labels(spark, data_root):
    result = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    assert (result.held_out == (assign_folds(result.doc_id, 5) == 0)).all()
    holdout = result[result.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    assert holdout[holdout.toxic == 1].predicted.mean() >= 0.9
    assert holdout[holdout.toxic == 0].predicted.mean() <= 0.01


def test_language_accuracy_on_held_out_documents(spark, folder):
    result = queries.predicted_languages(spark, folder).toArrow().to_pandas()
    assert (result.held_out == (assign_folds(result.doc_id, 4) == 2)).all()
    holdout = result[result.held_out & (result.lang_pred != "und")].merge(
        pd.read_parquet(f"{folder}/documents.parquet")
    )
    assert (holdout.lang_pred == holdout.lang).mean() >= 0.95


def test_nearest_neighbour_recall(spark, folder):
    result = queries.embedding_neighbours(spark, folder).toArrow().to_pandas()
    embeddings = (
        pd.read_parquet(f"{folder}/embeddings.parquet").set_index("vec_id").embedding
    )
    vectors = pd.DataFrame(np.stack(embeddings).astype(float), embeddings.index)
    query_ids = vectors.index[vectors.index % 20 == 0]
    ground_truth = {
        (n, neighbour)
        for n in query_ids
        for neighbour in (vectors @ vectors.loc[n]).drop(n).nlargest(20).index
    }
    assert len(result) == len(ground_truth)
    assert len(ground_truth & set(zip(result.query_id, result.vec_id))) >= 0.9 * len(
        ground_truth
    )
