"""Small test corpora. All texts are synthetic."""

import random

from farelens.llm.tables import DOCUMENTS_SCHEMA
from tests.helpers import make_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "size",
    "score",
    "count",
    "label",
    "tokens",
    "ids",
    "rate",
    "n_tokens",
    "kept",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  padded   with\tblanks \n\n and\r\nbreaks too   　x, y. ",
    "12345 !!! ---",
    "naïve Ünïcode ﬁ İstanbul 𝔘 🙂 \x00 ꙮ",
    "没有空格的句子也是文本" * 5,
    "again " * 3000,
    "x" * 5000,
]


def words(rng: random.Random, count: int, alphabet: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def documents(spark, texts, **columns):
    """Build a documents DataFrame with ids starting at 0. Other columns may be passed as lists."""
    columns = {"doc_id": range(len(texts)), "text": texts, **columns}
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [dict(zip(columns, row)) for row in zip(*columns.values(), strict=True)],
    )


def make_edge_case_documents(spark):
    """Build documents with edge-case texts, a duplicate row, a duplicate id, two null ids and conflicting columns."""
    texts = [
        *EDGE_CASE_TEXTS,
        "twice the very same row",
        "twice the very same row",
        "only its id is the same",
        "no id",
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None]
    labels = [None if n % 3 == 0 else "en" for n in range(len(texts))]
    docs = documents(spark, texts, doc_id=ids, lang=labels, source=labels)
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def meets_jaccard_threshold(left: set, right: set, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )
