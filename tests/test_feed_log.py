"""Feed log tests: exactly-once ingestion, use as a sync source, crash recovery and compaction."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from lockstep import CONTACTS, DataFolder, Mode, UnknownFeed, sync_entity
from lockstep.cli import main
from lockstep.operators.frames import create_small_dataframe
from lockstep.operators.state import STATE_SCHEMA
from lockstep.plans.landing import compact_log
from tests.support import collect_by_id, day, record, records, values


@pytest.fixture
def feed_log(spark, tmp_path):
    return DataFolder(spark, str(tmp_path / "logs")).feed_log(CONTACTS)


def collect_seqs(df):
    return sorted(row.seq for row in df.collect())


def undo_last_commit(feed_log):
    max(Path(feed_log.folder.path).glob("*/_SUCCESS")).unlink()


def make_state_df(spark, watermark):
    row = {
        "object_type": "contacts",
        "watermark": watermark,
        "source_count": 0,
        "target_count": 0,
    }
    return create_small_dataframe(spark, [row], STATE_SCHEMA)


def test_landing_is_idempotent_and_recovers_from_interruption(spark, feed_log):
    feed = records(
        spark, *(record("1", version) for version in (day(1), day(1), "junk", day(9)))
    )
    feed_log.land(feed.where("seq IN (0, 2)"))
    feed_log.land(feed)
    undo_last_commit(feed_log)
    assert collect_seqs(feed_log.read()) == [0, 2]
    for _ in range(2):
        feed_log.land(feed.union(feed))
        assert collect_seqs(feed_log.read()) == [0, 1, 2, 3]
    assert collect_seqs(feed_log.read(since=day(2))) == [1, 3]


def test_compaction_drops_only_superseded_records_past_retention(spark, feed_log):
    versions = [day(1), day(2), day(2), day(3), day(3), "junk", day(9)]
    feed = records(
        spark, *(record("1", ts, extra="x") for ts in versions), record("2", day(1))
    )
    feed_log.land(feed)
    assert compact_log(feed_log, make_state_df(spark, None)).records_after == 8

    state = make_state_df(spark, day(10) + timedelta(microseconds=900))
    compact_log(feed_log, state)
    undo_last_commit(feed_log)
    for count_before in (8, 6):
        report = compact_log(feed_log, state)
        assert (report.records_before, report.records_after) == (count_before, 6)
    compacted_df = feed_log.read().select(*feed.columns).orderBy("seq")
    assert compacted_df.collect() == feed.where("seq NOT IN (0, 2)").collect()
    assert len(feed_log.superseded()) == 2


def test_cli_lands_new_files_then_reads_from_log(spark, warehouse, tmp_path, capsys):
    raw_dir = str(tmp_path / "raw")
    log_dir = str(tmp_path / "logs")
    common_args = ["--warehouse", warehouse.folder.path, "--only", "contacts"]
    warehouse.state.replace(make_state_df(spark, day(5)))
    feed = records(
        spark,
        *(record(key, day(n)) for key, n in [("1", 1), ("1", 2), ("2", 6), ("3", 7)]),
    )
    for condition in ("seq < 3", "seq = 3", "false"):
        feed.where(condition).write.parquet(
            f"{raw_dir}/contact_feed.parquet", mode="append"
        )
        assert (
            main(["land", "--data", raw_dir, "--logs", log_dir, "--only", "contacts"])
            == 0
        )
    assert len(list(Path(log_dir).glob("*/landing=*"))) == 2

    assert main(["check", "--data", log_dir, *common_args]) == 0
    assert json.loads(capsys.readouterr().out)["contacts_changed"] == 2
    assert (
        main(
            [
                "sync",
                "--data",
                str(tmp_path / "unused"),
                "--logs",
                log_dir,
                *common_args,
            ]
        )
        == 0
    )
    assert collect_by_id(warehouse.table("contacts").read(), "modified_at") == {
        "2": day(6),
        "3": day(7),
    }
    assert (
        main(["compact-logs", "--logs", log_dir, "--retention-days", "1", *common_args])
        == 0
    )
    assert "records_before=4, records_after=3" in capsys.readouterr().out


def test_lands_single_file_feed(spark, awkward_dir, tmp_path):
    assert main(["land", "--data", awkward_dir, "--logs", str(tmp_path)]) == 0
    raw_df, landed_df = (
        DataFolder(spark, path).changes(CONTACTS)
        for path in (awkward_dir, str(tmp_path))
    )
    assert values(landed_df, *raw_df.columns) == values(raw_df)


def test_rejects_feed_with_unknown_schema(spark, warehouse, tmp_path):
    records(spark, record("1", day(1))).drop("properties").write.parquet(
        f"{tmp_path}/contact_feed.parquet"
    )
    source = DataFolder(spark, str(tmp_path)).source(CONTACTS)
    with pytest.raises(UnknownFeed):
        sync_entity(warehouse, source, day(9), Mode.INCREMENTAL)
