"""Tests for stored tables: idempotent loads, failure recovery and partial overwrites."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import LongType

from sessionflow.plans import maintenance
from sessionflow.rides.publishing import DailySessionTable, SessionsByDate
from sessionflow.rides.recovery import SessionsWithQuarantine
from sessionflow.schemas import struct_of
from sessionflow.sources import datasets
from sessionflow.sources.storage import Folder, ScratchTable, create_scratch_folder
from sessionflow.sources.tables import (
    JsonLinesUpsertTable,
    PartitionOverwriteTable,
    SnapshotTable,
    MicroBatchLog,
)
from tests.awkward import HOUR, MINUTE, at, point
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.frames import make_deliveries_df, make_df, make_points_df

PAIR_SCHEMA = struct_of(key=LongType(), value=LongType())


def make_pairs_df(spark, *rows):
    return make_df(spark, PAIR_SCHEMA.simpleString(), rows)


def list_files(folder) -> list[Path]:
    return sorted(Path(folder.path).rglob("*"))


@contextmanager
def dying_before_the_marker():
    """Simulate a crash after a load writes all its data files but before it writes the commit marker."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_bytes", raise_interrupted)
        yield


def test_scratch_folder_is_created_in_shared_storage(spark):
    scratch = create_scratch_folder(spark, "test")
    assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir", "file:"))
    assert scratch.exists()


def test_releasing_scratch_table_deletes_its_files(spark):
    table = ScratchTable(make_pairs_df(spark, (1, 2)))
    files = [Folder(spark, path) for path in table.rows.inputFiles()]
    assert files and collect_rows(table.rows) == [(1, 2)]
    table.release()
    assert not any(file.exists() for file in files)


def test_micro_batch_append_is_idempotent_and_atomic(spark, folder):
    log = MicroBatchLog(folder, PAIR_SCHEMA)
    assert log.append(0, make_pairs_df(spark, (1, 10), (2, 20)))
    with pytest.raises(PySparkException):
        log.append(1, spark.range(9).selectExpr("id AS key", "1 div (8 - id) AS value"))
    assert log.append(1, make_pairs_df(spark, (2, 21)))
    assert not log.append(1, make_pairs_df(spark, (2, 99)))
    assert_same_rows(log.read(), [(1, 10), (2, 20), (2, 21)])
    assert_same_rows(log.before(1), [(1, 10), (2, 20)])
    assert_same_rows(log.latest(["key"]), [(1, 10), (2, 21)])


def test_uncommitted_micro_batch_is_not_visible_until_retried(spark, folder):
    log = MicroBatchLog(folder, PAIR_SCHEMA)
    with dying_before_the_marker():
        log.append(0, make_pairs_df(spark, (1, 10)))
    assert list(Path(folder.path).rglob("*.parquet")) and log.read().isEmpty()
    assert log.append(0, make_pairs_df(spark, (1, 10), (2, 20)))
    assert_same_rows(log.read(), [(1, 10), (2, 20)])


@pytest.mark.parametrize("kind", ["partitions", "snapshot", "json"])
def test_uncommitted_load_is_not_visible_until_retried(spark, folder, kind):
    table = {
        "partitions": PartitionOverwriteTable(folder, PAIR_SCHEMA, "key"),
        "snapshot": SnapshotTable(folder, PAIR_SCHEMA),
        "json": JsonLinesUpsertTable(folder, PAIR_SCHEMA, ["key"]),
    }[kind]

    def load(*rows):
        if kind == "partitions":
            table.replace("daily", make_pairs_df(spark, *rows), ())
        elif kind == "json":
            table.merge(make_pairs_df(spark, *rows))
        else:
            with table.replacing("daily") as write_snapshot:
                write_snapshot(make_pairs_df(spark, *rows))

    load((1, 10))
    with dying_before_the_marker():
        load((1, 11))
    assert collect_rows(table.read()) == [(1, 10)]
    load((1, 11), (2, 20))
    assert_same_rows(table.read(), [(1, 11), (2, 20)])


def test_quarantine_replay_loads_each_repaired_line_exactly_once(spark, data, folder):
    lines_df = datasets.ride_lines(spark, data["awkward"])
    table = SessionsWithQuarantine(folder)
    table.load("captures", lines_df)
    quarantined_rows = set(collect_rows(table.quarantine()))
    with dying_before_the_marker():
        table.replay_quarantine()
    table.replay_quarantine()
    files_before = list_files(folder)
    table.load("captures", lines_df)
    SessionsWithQuarantine(folder).replay_quarantine()

    assert list_files(folder) == files_before
    assert_matches_sql(
        table.sessions(), maintenance.RECOVERED_SESSIONS_SQL, data["awkward"]
    )
    remaining_rows = collect_rows(table.quarantine())
    assert set(remaining_rows) < quarantined_rows
    assert (
        table.sessions().agg(F.sum("count")).first()[0] + len(remaining_rows)
        == lines_df.count()
    )


def test_replace_overwrites_only_given_partitions(spark, folder):
    table = PartitionOverwriteTable(folder, PAIR_SCHEMA, "key")
    table.replace("first", make_pairs_df(spark, (1, 10), (2, 20), (3, 30)), ())
    table.replace("second", make_pairs_df(spark, (2, 21), (4, 40)), ["2", "3", "5"])
    assert_same_rows(table.read(), [(1, 10), (2, 21), (4, 40)])
    assert_same_rows(table.read(["1", "3"]), [(1, 10)])
    assert table.has_load("second") and not table.has_load("sec")
    assert [path.rsplit("_", 1)[1] for path in table.superseded()] == [
        "first/key=2",
        "first/key=3",
    ]


def test_daily_loads_are_resumable_and_idempotent(spark, data, folder):
    deliveries_df = datasets.ride_points(spark, data["small"])
    is_before_cutoff = unix_micros("publish_time") < at("2023-11-05T00:00")
    DailySessionTable(folder).load(deliveries_df.filter(is_before_cutoff))
    table = DailySessionTable(folder)
    table.load(deliveries_df)
    files_before = list_files(folder)
    table.load(deliveries_df)
    assert list_files(folder) == files_before
    assert_matches_sql(
        table.sessions(), maintenance.UPSERTED_SESSIONS_SQL, data["small"]
    )


def test_load_extends_multi_day_session_without_rewriting_old_partitions(spark, folder):
    start_time = at("2023-11-01T12:00")
    day = 24 * HOUR
    long_ride = [
        point("endless", start_time + n * 6 * MINUTE) for n in range(4 * 240 + 1)
    ]
    first_load = [
        {**row, "publish_time": start_time}
        for row in (*long_ride[:-1], point("brief", start_time))
    ]
    table = DailySessionTable(folder)
    table.load(
        make_deliveries_df(
            spark,
            [*first_load, {**long_ride[-1], "publish_time": start_time + 4 * day}],
        )
    )
    assert_same_rows(
        table.sessions().select("ride_id", "count"), [("endless", 961), ("brief", 1)]
    )
    assert [path.name for path in Path(folder.path).glob("*11-05/shelf=*")] == [
        "shelf=long"
    ]


def test_backfill_can_empty_date_partition_and_is_idempotent(spark, folder):
    midnight = at("2023-11-04T00:00")
    on_time_points = [
        point("moved", midnight + MINUTE),
        point("other day", midnight + 30 * HOUR),
    ]
    late_points = [
        point("moved", midnight - MINUTE),
        point("other day", midnight + 30 * HOUR),
    ]
    table = SessionsByDate(folder)
    table.store(make_points_df(spark, on_time_points))
    for _ in range(2):
        table.backfill(
            date(2023, 11, 4), make_points_df(spark, on_time_points + late_points)
        )
        assert collect_rows(table.sessions().select("ride_id", "count")) == [
            ("other day", 1)
        ]
