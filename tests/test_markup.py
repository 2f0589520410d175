import random
from html.parser import HTMLParser

from pyspark.sql import functions as F

from farelens.functions.markup import select_texts
from tests.helpers import make_df, values


class ReferenceSelector(HTMLParser):
    """Reference HTML parser that collects the text of each element matching a selector."""

    def __init__(self, html, selector):
        super().__init__()
        self.tag, *self.classes = selector.split(".")
        self.open, self.found = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        text_parts = []
        if tag == self.tag and set(self.classes) <= set(
            (dict(attrs).get("class") or "").split()
        ):
            self.found.append(text_parts)
        if tag not in ("br", "img"):
            self.open.append(text_parts)

    def handle_endtag(self, tag):
        self.open.pop()

    def handle_data(self, data):
        for text_parts in self.open:
            text_parts.append(data)


def random_markup(rng, depth):
    leaf_fragments = [
        "12,5",
        " \n",
        "&nbsp;x",
        "&amp;lt;",
        "&lt;p&gt;",
        'say "hi" $1 \\',
        "<br>",
        '<img class="a b">',
        '<!-- <p class="a b">no</p> > -->',
        "<script>if (a<b) write('<p class=\"a b\">no</p>')</script>",
    ]
    attributes = [
        "",
        ' class="a b"',
        ' class=" b\n c  a"',
        ' class="a"',
        ' class="A b"',
        ' class="a b-old"',
        ' data-class="a b" class="x"',
        ' title="1 > 0, <p class=" hidden="" class="b a"',
    ]
    parts = []
    for _ in range(rng.randint(0, 4)):
        if depth and rng.random() < 0.6:
            tag = rng.choice(["p", "pre", "span", "span"])
            parts.append(
                f"<{tag}{rng.choice(attributes)}>{random_markup(rng, depth - 1)}</{tag}>"
            )
        else:
            parts.append(rng.choice(leaf_fragments))
    return "".join(parts)


def extract_texts(spark, cases):
    pages_df = make_df(
        spark,
        "n int, html string, selector string",
        [(n, *case) for n, case in enumerate(cases)],
    )
    extracted_df = pages_df.select(
        "n", select_texts(F.col("html"), F.col("selector")).alias("texts")
    )
    return [texts for _, texts in values(extracted_df)]


def test_select_texts_matches_reference_parser_on_random_pages(spark):
    rng = random.Random(3)
    cases = [
        (random_markup(rng, 5), rng.choice(["p.a.b", "span.b.a", "span.a", "img.a"]))
        for _ in range(600)
    ]
    expected = [
        ["".join(text_parts).strip() for text_parts in ReferenceSelector(*case).found]
        for case in cases
    ]
    assert sum(map(len, expected)) > 500
    assert extract_texts(spark, cases) == expected


def test_handles_missing_deeply_nested_and_large_pages(spark):
    nested_html = '<div class="a">' + "<div>" * 700 + "1" + "</div>" * 700 + "2</div>3"
    large_html = (
        '<p class="a">' + "<b>7</b>" * 50_000 + "</p>" + '<p class="a">8</p>' * 5_000
    )
    large_html += '<b class="a">' * 9 + "9" + "</b>" * 9
    cases = [
        (None, "p.a"),
        ("", "p.a"),
        (nested_html, "div.a"),
        (large_html, "p.a"),
        (large_html, "b.a"),
    ]
    cases.append(('<p class="w-1/2 a+ $%s">9</p>', "p.w-1/2.a+.$%s"))
    assert extract_texts(spark, cases) == [
        [],
        [],
        ["12"],
        ["7" * 50_000] + ["8"] * 5_000,
        ["9"] * 9,
        ["9"],
    ]
