"""Test unpacking uploads into files, using synthetic data."""

import pytest

from farelens.sources import state_files
from farelens.sources.state_files import read_state_entries
from tests.helpers import values

UPLOAD_SCHEMA = "file_id bigint, content string"


def test_small_state_files_are_packed_into_few_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(3 * parallelism):
        (tmp_path / f"{i}.json").write_text(f'{{"a|AAA|BBB|2025-03-15": {i}}}')
    (tmp_path / "large.json").write_text(
        '{"a|AAA|BBB|2025-03-15":' + "\n" * 300_000 + "-1}"
    )
    assert (
        state_files._files(session, str(tmp_path)).rdd.getNumPartitions()
        <= parallelism + 1
    )
    assert values(
        read_state_entries(session, str(tmp_path)), "last_sent_price"
    ) == list(range(-1, 3 * parallelism))
