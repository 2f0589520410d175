from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from farelens.jobs.tables import LOG
from farelens.schemas import SEARCH_PAGES, SITE_RULES
from farelens.sources.files import Location
from farelens.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from farelens.sources.store import Store, Table
from tests.helpers import TODAY, day, make_df, values

NOTES_TABLE = Table(
    "notes",
    "day date, name string, n int",
    key=("day", "name"),
    period="day",
    present="NOT n <=> -1",
)


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(2), "numbers")
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3), "numbers").inputFiles()
        ]
        assert files
        assert all(
            file.exists()
            and file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 2


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_transactions_are_atomic(spark, store):
    df = make_df(spark, NOTES_TABLE.schema, [(TODAY, "a", 1)])
    with pytest.raises(KeyboardInterrupt), store.update() as txn:
        txn.append(NOTES_TABLE, df)
        raise KeyboardInterrupt
    assert store.read(NOTES_TABLE).isEmpty()

    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.append(NOTES_TABLE, df)
    first_txn.publish()
    second_txn.marks["rival"] = 1
    with pytest.raises(FileExistsError):
        second_txn.publish()
    assert values(store.read(NOTES_TABLE)) == [(TODAY, "a", 1)]


def test_store_resolves_latest_version(store):
    for version in range(1, 12):
        with store.update() as txn:
            txn.marks["count"] = version
        assert Store(store.spark, store.root).version() == version


def test_only_one_concurrent_writer_creates_version_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "exists", lambda _: False)
    version_path = Location(spark, str(tmp_path / "version"))
    version_path.create_text("first")
    with pytest.raises(FileExistsError):
        version_path.create_text("second")
    assert version_path.read_text() == "first"
    assert [file.name for file in tmp_path.iterdir()] == ["version"]


def test_upserts_accumulate_then_compact_only_affected_partitions(
    spark, store, monkeypatch
):
    def upsert(*rows):
        with store.update() as txn:
            txn.upsert(NOTES_TABLE, make_df(spark, NOTES_TABLE.schema, rows))

    monkeypatch.setattr("farelens.sources.store.MAX_LOOSE_FOLDERS", 2)
    with store.update() as initial_txn:
        initial_txn.replace(
            NOTES_TABLE,
            make_df(
                spark,
                NOTES_TABLE.schema,
                [(day(0), "a", 1), (day(1), "a", 2), (day(3), "gone", 3)],
            ),
        )
    upsert((day(1), "a", 7), (day(3), "gone", -1))
    upsert((day(1), "a", None), (day(2), "c", 4))
    expected = [(day(0), "a", 1), (day(1), "a", None), (day(2), "c", 4)]
    assert values(store.read(NOTES_TABLE)) == expected
    assert (
        values(
            store.snapshot().lookup(
                NOTES_TABLE, make_df(spark, NOTES_TABLE.schema, [(day(1), "a", 0)])
            )
        )
        == expected[1:2]
    )
    assert store.snapshot().unused_folders() == []

    upsert((day(2), "d", 5))
    assert values(store.read(NOTES_TABLE)) == [*expected, (day(2), "d", 5)]
    assert store.snapshot().folders(
        NOTES_TABLE, [day(0).isoformat()]
    ) == initial_txn.folders(NOTES_TABLE, [day(0).isoformat()])
    assert len(store.snapshot().unused_folders()) == 3
