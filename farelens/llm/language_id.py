"""Identify languages with a nearest-centroid classifier over TF-IDF character n-grams.

Each text is a unit vector of its hashed 1- to 3-grams. Each language has several centroids, fitted by spherical
k-means, so its registers or scripts need not share one mean. The nearest centroid by cosine similarity predicts the
language. A text that is farther from it than nearly all training texts of similar length is marked as rejected.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm import arrays
from farelens.llm.frames import pack_columns, unpack_columns
from farelens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_HASH_BITS = 14
_FEATURES = 1 << _HASH_BITS
_MAX_NGRAM_LENGTH = 3
_LENGTH_BUCKETS = 32
_COSINE_BINS = 200
_MIN_CLUSTER_FRACTION = 0.05
_HAS_LETTER = r"coalesce(text RLIKE '\\p{L}', false)"


@dataclass(frozen=True)
class LanguageModel:
    """Centroid `i` belongs to `languages[owners[i]]`. `floors` holds cosine rejection thresholds by language and length."""

    languages: list[str]
    owners: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest language index, cosine similarity and length bucket for each row of n-gram counts."""
        cosines = _tfidf_vectors(counts, self.idf).astype(np.float64) @ self.centroids.T
        length_buckets = np.minimum(
            np.log2(counts.sum(axis=1) + 1), _LENGTH_BUCKETS - 1
        ).astype(np.int32)
        return (
            self.owners[cosines.argmax(axis=1)],
            cosines.max(axis=1).round(6).clip(0, 1),
            length_buckets,
        )


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    sample_size: int = 1000,
    rejection_rate: float = 0.01,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`; other columns are ignored.

    Document frequencies and rejection thresholds use all those rows. Each language's `centroids` are fitted to at
    most `sample_size` of its distinct texts, sampled by hash. About `rejection_rate` of the training texts are
    rejected. If no rows qualify, the model has no languages. More than `MAX_LANGUAGES` raises `ValueError`.
    """
    labelled = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").select(
        "lang", arrays.clean_text().alias("text")
    )
    lang_counts = materialize(
        labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")),
        "languages",
    )
    counts_by_lang = dict(lang_counts.limit(MAX_LANGUAGES + 1).collect())
    languages = sorted(counts_by_lang)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages.")

    counter = NgramCounter()
    idf = _compute_idf(labelled, counter, counts_by_lang)
    centroid_rows = _fit_centroids(
        _sample_per_language(labelled, lang_counts, sample_size),
        counter,
        idf,
        centroids,
    )
    model = LanguageModel(
        languages,
        np.array([languages.index(row.lang) for row in centroid_rows], np.int32),
        np.array(
            [np.frombuffer(row.centroid, np.float32) for row in centroid_rows],
            np.float64,
        ),
        idf,
        np.zeros((len(languages), _LENGTH_BUCKETS)),
    )
    return (
        replace(
            model,
            floors=_fit_rejection_thresholds(labelled, counter, model, rejection_rate),
        )
        if languages
        else model
    )


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (its cosine similarity) and `rejected`, computed only from the full `text`.

    A rejected text still gets its nearest language, with ties going to the first in sort order. A text that is null
    or has no letters is rejected as `und` with score 0, as is every text if the model has no languages. All rows and
    columns are preserved, except that existing columns with the output names are overwritten.
    """
    counter = NgramCounter()

    def classify(texts: pa.Array) -> pa.Array:
        lang_ids, cosines, length_buckets = _predict_languages(texts, counter, model)
        columns = [
            pa.array(model.languages).take(lang_ids),
            cosines,
            cosines <= model.floors[lang_ids, length_buckets],
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    prediction = F.expr(
        f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, true AS rejected)"
    )
    if model.languages:
        classified = arrays.apply_text_udf(
            classify, "lang_pred string, score double, rejected boolean"
        )
        prediction = F.when(F.expr(_HAS_LETTER), classified).otherwise(prediction)
    return unpack_columns(
        pack_columns(docs, found=prediction),
        **{name: f"found.{name}" for name in ("lang_pred", "score", "rejected")},
    )


class NgramCounter:
    """Counts hashed n-grams of lowercased letters and marks, collapsing everything between words to one separator."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._is_letter = np.char.isalpha(code_points.view("U1"))
        self._is_letter[: 1 << 16] |= np.array(
            [unicodedata.category(chr(code))[0] == "M" for code in range(1 << 16)]
        )

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield n-gram count matrices for small batches of texts, with one row per text."""
        for row_slice in arrays.slice_texts(texts, 1 << 17, bytes_per_row=1 << 12):
            padded = [f" {text.lower()} " for text in texts[row_slice].to_pylist()]
            codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
            offsets = arrays.lengths_to_offsets([len(text) for text in padded])
            is_letter = self._is_letter.take(codes)
            keep_mask = is_letter | np.roll(is_letter, 1)
            keep_mask[offsets[:-1]] = True
            keep_indices = np.flatnonzero(keep_mask)
            codes = (codes * is_letter).take(keep_indices) + np.uint32(1)
            row_offsets = (
                arrays.owners(np.searchsorted(keep_indices, offsets)) << _HASH_BITS
            )

            flat_indices = []
            hashes = np.zeros(len(codes) + 1, np.uint32)
            for n in range(_MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[n:]) * np.uint32(
                    0x9E3779B1
                )
                flat_indices.append(
                    (row_offsets[n:] + (hashes >> 32 - _HASH_BITS))[
                        row_offsets[n:] == row_offsets[: len(hashes)]
                    ]
                )
            counts = np.bincount(
                np.concatenate(flat_indices), minlength=len(padded) * _FEATURES
            )
            yield counts.reshape(len(padded), _FEATURES).astype(np.float32)


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return unit TF-IDF vectors, using square-root term frequency so that a repeated word cannot dominate."""
    return _l2_normalise(np.sqrt(counts) * idf)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _predict_languages(
    texts: pa.Array, counter: NgramCounter, model: LanguageModel
) -> list[np.ndarray]:
    return [
        np.concatenate(parts)
        for parts in zip(*map(model.nearest, counter.blocks(texts)))
    ]


def _compute_idf(
    known: DataFrame, counter: NgramCounter, counts_by_lang: dict[str, int]
) -> np.ndarray:
    """Compute IDF with languages weighted equally, so a passage in a rare language cannot dominate its document."""
    fixed_point_weights = {
        lang: 16 * max(counts_by_lang.values()) // n_texts
        for lang, n_texts in counts_by_lang.items()
    }

    def count_doc_frequencies(batches: arrays.Batches) -> arrays.Batches:
        partial_counts = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for lang in batch["lang"].unique():
                for counts in counter.blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    partial_counts += (counts > 0).sum(axis=0) * fixed_point_weights[
                        lang.as_py()
                    ]
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(partial_counts),
                "texts": partial_counts[partial_counts > 0],
            }
        )

    feature_counts = (
        arrays.map_batches(known, count_doc_frequencies, "feature bigint, texts bigint")
        .groupBy("feature")
        .sum("texts")
    )
    doc_frequencies = np.zeros(_FEATURES)
    for feature, weighted_count in feature_counts.collect():
        doc_frequencies[feature] = weighted_count / 16
    # Every text contains the separator, so the maximum document frequency equals the number of texts.
    return (1 + np.log((1 + doc_frequencies.max()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _sample_per_language(
    known: DataFrame, lang_counts: DataFrame, sample_size: int
) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes, dropping unlikely candidates before the shuffle."""
    hashed = known.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5).join(
        F.broadcast(lang_counts), "lang"
    )
    candidates = (
        hashed.filter(F.col("draw") * F.col("texts") <= 2 * sample_size + 50)
        .select("lang", "text", "draw")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(F.col("place") <= sample_size)


def _fit_centroids(
    sample: DataFrame, counter: NgramCounter, idf: np.ndarray, max_clusters: int
) -> list:
    def cluster_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("place")["text"].combine_chunks()
        vectors = np.vstack(
            [_tfidf_vectors(counts, idf) for counts in counter.blocks(texts)]
        )
        centroids = _spherical_k_means(vectors, max_clusters)
        return pa.table(
            {
                "lang": group["lang"][: len(centroids)],
                "centroid": [centroid.tobytes() for centroid in centroids],
            }
        )

    return sorted(
        sample.groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroid binary")
        .collect()
    )


def _spherical_k_means(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Run spherical k-means to convergence. Tiny clusters are dropped, as they hold noise and mislabelled texts."""
    centroids = vectors[:max_clusters]
    prev_score = -1.0
    while True:
        cosines = vectors @ centroids.T
        membership = cosines.argmax(axis=1) == np.arange(len(centroids))[:, None]
        cluster_sizes = membership.sum(axis=1)
        membership = membership[
            cluster_sizes
            >= min(_MIN_CLUSTER_FRACTION * len(vectors), cluster_sizes.max())
        ]
        converged = (
            len(membership) == len(centroids)
            and cosines.max(axis=1).mean() < prev_score + 1e-5
        )
        centroids = _l2_normalise(membership.astype(np.float32) @ vectors)
        prev_score = cosines.max(axis=1).mean()
        if converged:
            return centroids


def _fit_rejection_thresholds(
    known: DataFrame, counter: NgramCounter, model: LanguageModel, rejection_rate: float
) -> np.ndarray:
    """Compute training cosine quantiles by language and length. Sparse buckets reuse the next shorter one's value."""

    def assign_bins(texts: pa.Array) -> pa.Array:
        lang_ids, cosines, length_buckets = _predict_languages(texts, counter, model)
        return pa.array(
            np.ravel_multi_index(
                (lang_ids, length_buckets, (cosines * _COSINE_BINS).astype(int)), shape
            )
        )

    shape = (len(model.languages), _LENGTH_BUCKETS, _COSINE_BINS + 1)
    histogram = np.zeros(shape)
    for bin_index, n_texts in (
        known.select(arrays.apply_text_udf(assign_bins, "bigint").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    ):
        histogram.flat[bin_index] = n_texts
    totals = histogram.sum(axis=2)
    thresholds = (
        histogram.cumsum(axis=2) > rejection_rate * totals[:, :, None]
    ).argmax(axis=2) / _COSINE_BINS
    for bucket in range(_LENGTH_BUCKETS):
        is_sparse = totals[:, bucket] * rejection_rate < 1
        thresholds[is_sparse, bucket] = (
            thresholds[is_sparse, bucket - 1] if bucket else 0
        )
    return thresholds
