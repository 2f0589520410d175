"""Query plan cost checks for page parsing and row repair, using synthetic pages."""

from farelens.operators import pages
from farelens.schemas import SEARCH_PAGES, SITE_RULES
from tests.helpers import DEFAULT_SITE_RULE, make_df, page, values


def test_selectors_parse_identically_with_and_without_literal_patterns(
    spark, capsys, monkeypatch
):
    pages_df = make_df(spark, SEARCH_PAGES, [page(1, 0, [5, 6], ["A", "B"])])
    rules_df = make_df(spark, SITE_RULES, [DEFAULT_SITE_RULE])
    for max_prepared in (2, 0):
        monkeypatch.setattr(pages, "_MAX_PREPARED", max_prepared)
        parsed_df = pages.parse_search_pages(pages_df, rules_df)
        parsed_df.explain()
        assert (r"\Qfare\E" in capsys.readouterr().out) == bool(max_prepared)
        assert values(parsed_df, "prices", "airlines") == [(["5", "6"], ["A", "B"])]
