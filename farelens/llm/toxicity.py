"""Score text toxicity using weak supervision.

1. Apply lexicon and regex voters (labelling functions) to every text. Mine extra lexicons from any labelled texts.
2. Fit a generative label model to the votes on the whole corpus to estimate voter accuracies and correlations.
3. Train a linear classifier over votes, words and stems on that model's posterior labels. This also captures
   abusive terms that are in no lexicon but co-occur with terms that are.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.llm import arrays
from farelens.llm.frames import DOCUMENT_KEY, pack_columns, unpack_columns
from farelens.llm.label_model import LabelModel, fit_label_model, logistic
from farelens.llm.linear_classifier import fit_weights
from farelens.llm.voters import BUILT_IN_VOTERS, VoterEnsemble, Terms, Voter
from farelens.sources.scratch import materialize
from farelens.sources.tables import create_empty_df

_PRIOR_LOG_ODDS = -3.0
_PENALTY = 0.3
# Pseudo-count: the label model's posterior for a vote pattern has the weight of this many labelled texts.
_POSTERIOR_WEIGHT = 3
_MINED_LEXICONS = 6
_SLICE_BYTES = 1 << 20

Targets = Callable[[Terms, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. `weights` holds the intercept, then one weight per voter, then one per `vocabulary` term."""

    panel: VoterEnsemble
    label_model: LabelModel
    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(Terms(texts), self.panel, self.vocabulary)
        return pa.array(logistic(np.bincount(rows, self.weights[features])))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    max_examples: int = 30_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a toxicity model on the `text` column and optional `labels` with `doc_id` and `toxic` (0 or 1).

    Votes are counted over all rows. Lexicons and the classifier are fitted to at most `max_examples` labelled and as
    many unlabelled distinct texts, sampled by hash, and use at most `max_terms` terms. Labels that are null or have
    no matching document are ignored, and conflicting labels for a text are averaged. Other columns are ignored.
    For empty input, the model falls back to the voters' prior weights.
    """
    labels = (
        create_empty_df(docs.sparkSession, "doc_id bigint, toxic int")
        if labels is None
        else labels
    )
    examples = materialize(
        _sample_training_examples(docs, labels, max_examples), "toxicity-examples"
    )
    labelled = examples.filter("label IS NOT NULL")
    toxic_rate = labelled.agg(F.avg("label")).first()[0] or 0.0

    ensemble = VoterEnsemble(
        [
            *voters,
            *(
                _mine_lexicon_voters(labelled, toxic_rate, max_terms)
                if toxic_rate
                else ()
            ),
        ]
    )
    label_model, patterns, probabilities = _fit_to_votes(docs, labelled, ensemble)

    def impute_labels(terms: Terms, label: np.ndarray) -> np.ndarray:
        return np.where(
            np.isnan(label),
            probabilities[np.searchsorted(patterns, ensemble.votes(terms))],
            label,
        )

    vocabulary = np.sort(
        _select_predictive_terms(
            examples, impute_labels, max(toxic_rate, label_model.prior), max_terms
        )
    )
    return ToxicityModel(
        ensemble,
        label_model,
        vocabulary,
        _fit_classifier(examples, impute_labels, ensemble, vocabulary),
    )


def add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and `predicted`, 1 if score >= 0.5 and 0 otherwise.

    Scores depend only on the text, and a term's contribution is independent of its position and the text length. Null
    and empty texts score the same as a text with no predictive terms. All rows and columns are preserved, except that
    existing `score` and `predicted` columns are overwritten.
    """
    scored = pack_columns(
        docs, score=arrays.apply_text_udf(model.scores, "double", _SLICE_BYTES)
    )
    return unpack_columns(scored, score="score", predicted="int(score >= 0.5)")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the `text` and `label` of the training sample. Sampling uses only keys to avoid shuffling the text."""
    doc_labels = labels.groupBy("doc_id").agg(*aliased_columns(label="avg(int(toxic))"))
    keys = docs.select("doc_id", *aliased_columns(doc=DOCUMENT_KEY)).join(
        doc_labels, "doc_id", "left"
    )
    texts = keys.groupBy(*aliased_columns(draw="doc.text_hash")).agg(
        *aliased_columns(doc="min(doc)", label="avg(label)")
    )
    texts = materialize(texts, "distinct-texts")
    unlabelled, labelled = (
        texts.filter(predicate).orderBy("draw").limit(limit)
        for predicate in ("label IS NULL", "label IS NOT NULL")
    )
    sampled = docs.select(*aliased_columns(doc=DOCUMENT_KEY, text="text")).join(
        F.broadcast(unlabelled.union(labelled)), "doc"
    )
    return sampled.select(arrays.clean_text().alias("text"), "label")


def _with_targets(
    batches: Iterator[pa.RecordBatch], target_fn: Targets, slice_bytes: int
) -> Iterator[tuple[Terms, np.ndarray]]:
    """Yield terms and targets per slice. Targets are rounded to binary fractions so sums are independent of task order."""
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in arrays.slice_texts(batch["text"], slice_bytes)
    ):
        terms = Terms(chunk["text"])
        yield terms, np.round(
            target_fn(terms, chunk["label"].fill_null(np.nan).to_numpy()) * 2**16
        ) / 2**16


def _select_predictive_terms(
    examples: DataFrame, target_fn: Targets, toxic_rate: float, max_terms: int
) -> np.ndarray:
    """Return terms whose toxicity rate is well above the base rate, in descending order of its Wilson lower bound."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, targets in _with_targets(batches, target_fn, 4 * _SLICE_BYTES):
            text_idx, term_hashes = terms.distinct()
            group_starts = np.flatnonzero(np.diff(term_hashes, prepend=-1))
            sums = {
                "texts": np.diff(group_starts, append=len(term_hashes)),
                "toxic": np.add.reduceat(targets[text_idx], group_starts),
            }
            yield pa.record_batch({"term": term_hashes[group_starts], **sums})

    counts = arrays.map_batches(
        examples, count_terms, "term bigint, texts bigint, toxic double"
    ).groupBy("term")
    counts = counts.agg(*aliased_columns(texts="sum(texts)", toxic="sum(toxic)"))
    wilson_expr = (
        "(toxic + 2 - 2 * sqrt(toxic * (1 - toxic / texts) + 1)) / (texts + 4)"
    )
    bounds = counts.select("term", *aliased_columns(bound=wilson_expr))
    ranked_terms = bounds.filter(
        F.col("bound") > toxic_rate + (1 - toxic_rate) / 3
    ).orderBy(F.desc("bound"), "term")
    return np.array(
        [row.term for row in ranked_terms.limit(max_terms).collect()], np.int64
    )


def _mine_lexicon_voters(
    labelled: DataFrame, toxic_rate: float, max_terms: int
) -> list[Voter]:
    """Build lexicon voters from the top-ranked term of each toxic text, in tiers of decreasing confidence.

    Words that only co-occur with abusive terms never rank highest in a text, so they are excluded.
    """
    ranked_terms = _select_predictive_terms(
        labelled, lambda _, label: label, toxic_rate, max_terms
    )
    sort_order = np.argsort(ranked_terms)

    def get_best_rank(texts: pa.Array) -> pa.Array:
        best_ranks = np.full(len(texts), len(ranked_terms))
        text_idx, term_idx = Terms(texts).among(ranked_terms[sort_order])
        np.minimum.at(best_ranks, text_idx, sort_order[term_idx])
        return pa.array(best_ranks)

    ranks = (
        labelled.filter("label > 0.5")
        .select(arrays.apply_text_udf(get_best_rank, "bigint", _SLICE_BYTES))
        .distinct()
    )
    mined_terms = ranked_terms[
        sorted(rank for rank, in ranks.collect() if rank < len(ranked_terms))
    ]
    lexicons = [
        tuple(terms.tolist())
        for terms in np.array_split(mined_terms, _MINED_LEXICONS)
        if len(terms)
    ]
    tier_voters = [
        Voter(f"mined tier {tier}", 4, terms=terms)
        for tier, terms in enumerate(lexicons, 1)
    ]
    return [
        *tier_voters,
        Voter("several mined", 2, terms=tuple(mined_terms.tolist()), at_least=2),
    ]


def _fit_to_votes(
    docs: DataFrame, labelled: DataFrame, ensemble: VoterEnsemble
) -> tuple[LabelModel, np.ndarray, np.ndarray]:
    """Fit the label model and return it with the sorted observed vote patterns and their toxicity probabilities.

    Each probability is the model's posterior, updated with the labels of texts that have exactly that pattern. This
    corrects for relationships the model's dependency forest cannot represent, such as mutually exclusive voters.
    """
    votes = arrays.apply_text_udf(
        lambda texts: pa.array(ensemble.votes(Terms(texts))), "bigint", _SLICE_BYTES
    )
    text_votes = (
        docs.select("text")
        .unionByName(labelled, allowMissingColumns=True)
        .select("label", votes.alias("votes"))
    )
    aggs = aliased_columns(
        texts="count_if(label IS NULL)",
        clean="nvl(sum(1 - label), 0)",
        toxic="nvl(sum(label), 0)",
    )
    stats = (
        np.array(sorted(text_votes.groupBy("votes").agg(*aggs).collect()), float)
        .reshape(-1, 4)
        .T
    )
    vote_matrix = ensemble.fired(stats[0].astype(np.int64))
    initial_probabilities = logistic(
        _PRIOR_LOG_ODDS
        + vote_matrix @ np.array([voter.lean for voter in ensemble.voters])
    )
    model = fit_label_model(vote_matrix, stats[1], stats[2:], initial_probabilities)
    probabilities = (_POSTERIOR_WEIGHT * model.posterior(vote_matrix) + stats[3]) / (
        _POSTERIOR_WEIGHT + stats[2] + stats[3]
    )
    return model, stats[0], probabilities


def _extract_features(
    terms: Terms, ensemble: VoterEnsemble, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and active feature indices, sorted by text."""
    rows, vote_features = np.nonzero(
        np.insert(ensemble.fired(ensemble.votes(terms)), 0, 1, axis=1)
    )
    text_idx, term_idx = terms.among(vocabulary)
    rows = np.concatenate([rows, text_idx])
    features = np.concatenate([vote_features, 1 + len(ensemble.voters) + term_idx])
    order = np.argsort(rows, kind="stable")
    return rows[order], features[order]


def _fit_classifier(
    examples: DataFrame,
    target_fn: Targets,
    ensemble: VoterEnsemble,
    vocabulary: np.ndarray,
) -> np.ndarray:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, targets in _with_targets(batches, target_fn, _SLICE_BYTES):
            rows, features = _extract_features(terms, ensemble, vocabulary)
            feature_lists = arrays.lists(
                arrays.lengths_to_offsets(np.bincount(rows)), features
            )
            yield pa.record_batch({"features": feature_lists, "y": targets})

    featurized = arrays.map_batches(
        examples, featurize, "features array<bigint>, y double"
    )
    feature_groups = sorted(
        featurized.groupBy("features").agg(F.count("*"), F.sum("y")).collect()
    )
    counts, positives = (
        np.array([group[1:] for group in feature_groups], float).reshape(-1, 2).T
    )
    prior_weights = np.concatenate(
        [
            [_PRIOR_LOG_ODDS],
            [voter.lean for voter in ensemble.voters],
            np.zeros(len(vocabulary)),
        ]
    )
    return fit_weights(
        [group.features for group in feature_groups],
        counts,
        positives,
        prior_weights,
        _PENALTY,
    )
