import pytest

from farelens.cli import build_parser, main
from farelens.jobs.reports import read_digest
from farelens.jobs.tables import CURRENT_FARES, LOG
from farelens.sources.store import Store
from tests.helpers import TODAY, make_price_log, offer, values


def test_csv_import_is_idempotent_and_reports_malformed_records(
    spark, store, tmp_path, capsys
):
    log_df = make_price_log(
        spark,
        [offer(0, 5, row_seq=10), offer(0, 5, row_seq=30), offer(1, 4, row_seq=31)],
    )
    log_df.repartition(3).write.parquet(str(tmp_path / "log"))
    main(
        ["export-csv", "--log", str(tmp_path / "log"), "--out", str(tmp_path / "files")]
    )
    # The malformed record is synthetic test data.
    (tmp_path / "files" / "other.csv").write_text(
        "cut,short\n2025-03-02T00:00Z,a,AAA,BBB,2025-03-15,Air A,3,IRT,\n"
    )
    for expected_report in (
        "restored: 3\nmerged: 1\nduplicate: 0\n",
        "restored: 0\nmerged: 0\nduplicate: 4\n",
    ):
        main(["import-csv", "--store", store.root, "--files", str(tmp_path / "files")])
        assert (
            capsys.readouterr().out
            == f"{expected_report}bad_shape: 1\nbad_time: 0\nbad_key: 0\n"
        )
    assert values(store.read(LOG), "row_seq", "price") == [
        (10, 5),
        (30, 5),
        (31, 4),
        (32, 3),
    ]


def test_query_writes_its_store_under_the_output_directory(spark, tmp_path):
    output_dir = tmp_path / "out"
    main(
        [
            "query",
            "--name",
            "digests.daily_digest",
            "--tables",
            str(tmp_path),
            "--out",
            str(output_dir),
        ]
    )
    assert values(spark.read.parquet(str(output_dir)), "section") == ["no_prices"]
    assert values(
        read_digest(Store(spark, str(output_dir / "_stored")), TODAY), "section"
    ) == ["no_prices"]


def test_same_day_plan_ignores_end_date(spark, tables, tmp_path):
    args = [
        "plan",
        "--tables",
        tables,
        "--today",
        "2025-03-21",
        "--end-date",
        "2025-03-20",
        "--out",
    ]
    main([*args, str(tmp_path / "full")])
    main([*args, str(tmp_path / "same-day"), "--same-day"])
    assert spark.read.parquet(str(tmp_path / "full")).isEmpty()
    assert set(
        values(spark.read.parquet(str(tmp_path / "same-day")), "jalali_date")
    ) == {"1404-01-01"}


def test_backlog_is_processed_in_micro_batches(spark, store, tmp_path):
    inbox = str(tmp_path / "inbox")
    for price in (5, 3):
        make_price_log(spark, [offer(0, price)]).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)
    main(
        [
            "watch-log",
            "--store",
            store.root,
            "--inbox",
            inbox,
            "--view",
            "current_fares",
            "--max-bytes",
            "1",
        ]
    )
    assert store.version() == 2
    assert values(store.read(CURRENT_FARES), "offers", "price") == [(2, 3)]


def test_required_options_are_enforced():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["collect", "--store", "somewhere"])
