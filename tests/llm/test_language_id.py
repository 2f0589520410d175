import random

from farelens.llm.language_id import add_language, fit_language_model
from tests.helpers import collect_dicts, values
from tests.llm.corpora import documents, make_edge_case_documents, words

# Synthetic languages. The third uses two scripts, one of which is similar to the first language's.
ALPHABETS = [
    ("aa", "aeiklmnst"),
    ("bb", "aoubdgrst"),
    ("cc", "aeiklmnvz"),
    ("cc", "абвгдеклм"),
]


def corpus(spark, seed, count):
    rng = random.Random(seed)
    doc_alphabets = [ALPHABETS[n % len(ALPHABETS)] for n in range(count)]
    texts = [
        " ".join(words(rng, rng.randint(35, 55), alphabet)).capitalize()
        for _, alphabet in doc_alphabets
    ]
    return documents(spark, texts, lang=[lang for lang, _ in doc_alphabets])


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    model = fit_language_model(corpus(spark, 1, 600), centroids=2, sample_size=100)
    result = collect_dicts(add_language(corpus(spark, 2, 200), model))
    assert all(
        row["lang_pred"] == row["lang"] and 0 < row["score"] <= 1 for row in result
    )
    assert sum(row["rejected"] for row in result) <= 10

    first, second = model.centroids[model.owners == model.languages.index("cc")]
    assert first @ second < 0.5
    unknown_docs = documents(
        spark,
        [
            " ".join(words(random.Random(3), 45, alphabet))
            for alphabet in ("xyqwfhja", "αβγδε")
        ],
    )
    assert all(
        row["rejected"] and row["lang_pred"] in model.languages
        for row in collect_dicts(add_language(unknown_docs, model))
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = collect_dicts(add_language(docs, fit_language_model(docs)))
    assert len(result) == 15
    for row in result:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] == ("en" if has_letter else "und")
        assert 0 < row["score"] <= 1 if has_letter else row["score"] == 0


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    result = add_language(documents(spark, ["text"]), model)
    assert values(result, "lang_pred", "score", "rejected") == [("und", 0, True)]
