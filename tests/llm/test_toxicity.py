import random

import numpy as np
import pytest

from farelens.llm.label_model import fit_label_model
from farelens.llm.linear_classifier import fit_weights
from farelens.llm.toxicity import add_toxicity, fit_toxicity_model
from tests.helpers import make_df, collect_dicts, values
from tests.llm.corpora import documents, make_edge_case_documents, words

# The toxic test data is synthetic: common insults, plus invented words absent from every built-in lexicon.
KNOWN_TOXIC_WORDS = ["Idiot!", "“loser”", "scum,"]
SYNTHETIC_TOXIC_WORDS = ["zorp", "klonx", "vrusk"]


def corpus(seed, count, sample_toxic_words):
    """Generate random texts, adding toxic words to every tenth one."""
    rng = random.Random(seed)
    texts = [
        words(rng, 40, "abc") + (sample_toxic_words(rng) if n % 10 == 0 else [])
        for n in range(count)
    ]
    return [" ".join(rng.sample(text, len(text))) for text in texts]


def predict_toxicity(spark, model, texts):
    return [
        predicted
        for _, predicted in values(
            add_toxicity(documents(spark, texts), model), "doc_id", "predicted"
        )
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(9)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5, 0.5], [0.02, 0.05, 0.05, 0.1, 0.3]
    )
    votes = rng.random((50_000, 5)) < vote_rates
    correlated_votes = votes[:, 4] ^ (rng.random(50_000) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        vote_patterns,
        counts,
        np.zeros((2, len(vote_patterns))),
        vote_patterns.mean(axis=1),
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.precisions == pytest.approx(
        [true_labels[lf_votes == 1].mean() for lf_votes in votes.T], abs=0.04
    )
    assert (model.parents[5], model.correlations[5] > 0.9) == (4, True)
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > np.mean(
        (votes.mean(axis=1) >= 0.5) == true_labels
    )


def test_classifier_reproduces_soft_labels():
    weights = fit_weights(
        [[0], [0, 1]],
        np.array([1000.0, 1000.0]),
        np.array([100.0, 750.0]),
        np.zeros(3),
        1e-3,
    )
    assert weights == pytest.approx([np.log(1 / 9), np.log(27), 0], abs=1e-3)


def test_learns_new_toxic_words_from_cooccurrence_without_labels(spark):
    texts = corpus(
        1,
        1500,
        lambda rng: [
            *rng.sample(KNOWN_TOXIC_WORDS, 2 * (rng.random() < 0.9)),
            *SYNTHETIC_TOXIC_WORDS,
        ],
    )
    model = fit_toxicity_model(documents(spark, texts))
    scored_df = add_toxicity(
        documents(
            spark, ["ab ca", "ab " + " ".join(SYNTHETIC_TOXIC_WORDS), "ab LOSER idiot"]
        ),
        model,
    )
    clean_score, synthetic_score, known_score = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert clean_score < 0.1 < 0.9 < known_score
    assert len(model.vocabulary) >= 6
    assert synthetic_score > clean_score


def test_lexicons_learned_from_labels_generalize_to_held_out_texts(spark):
    def sample_toxic_words(rng):
        return rng.sample(rng.choice([KNOWN_TOXIC_WORDS, SYNTHETIC_TOXIC_WORDS]), 2)

    labels = [(n, int(n % 10 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    labels = make_df(spark, "doc_id bigint, toxic int", labels)
    model = fit_toxicity_model(
        documents(spark, corpus(2, 800, sample_toxic_words)), labels
    )
    held_out = [
        *corpus(3, 200, sample_toxic_words),
        "ab " * 100_000 + "klonx zorp",
        "ab " * 100_000,
        "ABC!!! " * 20,
    ]
    assert predict_toxicity(spark, model, held_out) == [
        int(n % 10 == 0) for n in range(203)
    ]


@pytest.mark.parametrize("rows", [0, 15])
def test_model_falls_back_to_priors_on_edge_case_or_empty_input(spark, rows):
    docs_df = make_edge_case_documents(spark).limit(rows)
    model = fit_toxicity_model(
        docs_df, make_df(spark, "doc_id bigint, toxic int", [(3, 0), (50, None)])
    )
    actual = collect_dicts(add_toxicity(docs_df, model))
    assert [
        (0 <= row["score"] < 0.5, row["predicted"], row["label"]) for row in actual
    ] == [(True, 0, "mine")] * rows
    assert predict_toxicity(
        spark, model, ["shut up, you stupid loser", "thank you"]
    ) == [1, 0]
