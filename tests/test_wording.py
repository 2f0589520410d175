"""Test the predefined queries that produce text or have no SQL equivalent."""

import json

from farelens import schemas
from farelens.operators.digest import daily_digest
from farelens.plans import steps
from tests.helpers import (
    DEFAULT_SITE_RULE,
    TODAY,
    make_df,
    make_price_log,
    offer,
    page,
    collect_dicts,
    values,
)


def test_drop_message_format_matches_in_replay_and_outbox(spark, tmp_path):
    make_price_log(
        spark, [offer(0, 2000), offer(1, 1500, airline="A & B")]
    ).write.parquet(f"{tmp_path}/price_log.parquet")
    pages = [page(1, 2, ["1,200"], ["A &amp; B"]), page(2, 3, [], error="refused")]
    make_df(spark, schemas.SEARCH_PAGES, pages).write.parquet(
        f"{tmp_path}/search_pages.parquet"
    )
    make_df(spark, schemas.SITE_RULES, [DEFAULT_SITE_RULE]).write.parquet(
        f"{tmp_path}/site_rules.parquet"
    )
    template = (
        "<b>Fare drop</b> on a.example\nAAA → BBB on 2025-03-15 for <b>{} IRT</b> with A &amp; B\n"
        "That is {}% under the earlier low of {}."
    )
    assert values(steps.drop_messages(spark, str(tmp_path)), "message") == [
        template.format("1,500", 25, "2,000")
    ]
    drop_alert, warning = sorted(
        collect_dicts(steps.alert_outbox(spark, str(tmp_path))),
        key=lambda row: row["timestamp_utc"],
    )
    assert (drop_alert["position"], drop_alert["message"]) == (
        1,
        template.format("1,200", 20, "1,500"),
    )
    assert warning["message"].startswith(
        "<b>No prices collected</b>\n1 search(es) failed"
    )
    assert drop_alert["message_id"] != warning["message_id"]


def test_brief_digest_omits_caveats(spark, tmp_path):
    assert values(steps.digest_report(spark, str(tmp_path)), "section") == ["no_prices"]
    log = make_price_log(spark, [offer(hour, 100) for hour in range(6)])
    log.write.parquet(f"{tmp_path}/price_log.parquet")
    brief_digest = dict(
        values(steps.digest_report(spark, str(tmp_path)), "section", "line")
    )
    full_digest = dict(values(daily_digest(log, TODAY), "section", "line"))
    assert (
        full_digest.pop("too_few_dates")
        == "Only 1 flight date(s), too few to compare weekdays."
    )
    assert (
        full_digest.pop("by_route")
        == brief_digest.pop("by_route").removesuffix(".") + " and may be the floor."
    )
    assert brief_digest == full_digest
    assert (
        brief_digest["cheapest_now"]
        == "Cheapest of all: AAA → BBB on 2025-03-15 for <b>100 IRT</b> with Air A"
    )


def test_state_entries_include_validation_errors(spark, tmp_path):
    # The malformed state files are synthetic.
    key_a, key_b, key_c = (f"{site}|A|B|2025-03-15" for site in "abc")
    contents = [
        json.dumps({key_a: 5.5, key_b: "Infinity", "short": 1}),
        f'{{"{key_c}": 1e999}}',
        "{",
    ]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    make_df(spark, schemas.STATE_FILES, files).write.parquet(
        f"{tmp_path}/state_files.parquet"
    )
    assert values(steps.signal_state_read(spark, str(tmp_path))) == [
        (0, key_a, 5.5, None),
        (0, key_b, None, "not_a_number"),
        (0, "short", 1, "bad_key"),
        (1, key_c, float("inf"), None),
        (2, None, None, "not_a_json_object"),
    ]
