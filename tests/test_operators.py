"""Tests for the generic operators against pure Python, including code paths for large inputs."""

import random
import statistics
from datetime import timedelta
from itertools import batched, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, spark_partition_id, struct
from pyspark.sql.types import LongType, StringType

from sessionflow import (
    AllTime,
    EventLog,
    Sessions,
    Tumbling,
    measures,
    summarize,
    tag_sessions,
)
from sessionflow.functions.times import MINUTE, SECOND
from sessionflow.operators import ordered, salting, thinning
from sessionflow.operators.chunks import session_chunks
from sessionflow.operators.lookup import with_max_before
from sessionflow.operators.ranks import exact_median, with_rank
from sessionflow.operators.rules import apply_session_rule
from sessionflow.operators.salting import with_group_totals
from sessionflow.plans import fleet, windows
from sessionflow.rides.tracks import trip_measures
from sessionflow.schemas import struct_of
from tests import awkward, brute_force
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.frames import make_df, make_points_df, setting


@pytest.fixture
def many_cuts(monkeypatch):
    """Lower the thresholds so small tables are sliced and salted like large ones."""
    monkeypatch.setattr(salting, "CROWDED_GROUP", 2)
    monkeypatch.setattr(ordered, "SMALLEST_MEAN_SLICE", 2)


def make_skewed_rows(num_duplicates: int) -> list[tuple]:
    """Build (key, time, value) rows with one hot key that has tied timestamps and duplicates."""
    rng = random.Random(1)
    rows = [
        (f"key-{rng.randrange(50)}", rng.randrange(60) * 10**6, n) for n in range(500)
    ]
    rows += [("large", rng.choice((0, rng.randrange(10**9))), n) for n in range(1000)]
    return rows + [("large", 0, None)] * num_duplicates


def make_skewed_df(spark, num_duplicates: int):
    return make_df(
        spark, "key string, t timestamp, value long", make_skewed_rows(num_duplicates)
    )


def test_summarize_supports_custom_measures(spark):
    rows = [
        ("a", seconds * 10**6, "up", value)
        for seconds, value in ((0, 1), (50, 2), (100, 9))
    ]
    events_df = make_df(
        spark, "device string, t timestamp, state string, value long", rows
    )
    extra = {
        "mean": measures.mean("value"),
        "spread": measures.spread("value"),
        "large": measures.count(col("value") > 1),
    }

    def compute_measures(windowing):
        log = EventLog(["device"], "t", "state")
        return summarize(events_df, log, windowing, extra=extra).select(
            "duration", *extra
        )

    assert_same_rows(compute_measures(Sessions(MINUTE)), [(100.0, 4.0, 8, 2)])
    assert_same_rows(compute_measures(AllTime()), [(100.0, 4.0, 8, 2)])
    assert_same_rows(
        compute_measures(Tumbling(MINUTE)), [(50.0, 1.5, 1, 1), (0.0, 9.0, 0, 1)]
    )


@pytest.mark.parametrize("gap_micros", [1, 10**6, 7_300_001, 10**10])
def test_sessions_match_reference_for_any_gap_partitioning_and_order(spark, gap_micros):
    sessions = Sessions(timedelta(microseconds=gap_micros))
    df = make_skewed_df(spark, 5)
    points = awkward.to_deliveries(
        [awkward.point(key, t=t) for key, t, _ in make_skewed_rows(5)]
    )
    expected = [
        (
            session[0]["ride_id"],
            session[0]["t"],
            session[-1]["t"] + gap_micros,
            len(session),
        )
        for session in brute_force.sessions(points, gap_micros)
    ]
    for input_df in (df.repartition(7), df.orderBy(desc("t")).coalesce(1)):
        result_df = sessions.aggregate(
            input_df, ["key"], "t", {"count": measures.count()}
        )
        assert_same_rows(result_df, expected)


def test_trip_measures_supports_custom_measures(spark):
    events = [
        awkward.point(time=awkward.START + n * 300 * awkward.SECOND) for n in range(3)
    ]
    trips_df = trip_measures(
        make_points_df(spark, events), {"charged": measures.total("meter_increment")}
    )
    assert collect_rows(trips_df.select("count", "distance_m", "charged")) == [
        (3, 0.0, 1.5)
    ]


def test_rejects_invalid_arguments(spark):
    log = EventLog(["key"], "t", "value")
    events_df = make_skewed_df(spark, 0)
    with pytest.raises(ValueError, match="count"):
        summarize(events_df, log, AllTime(), extra={"count": measures.total("value")})
    for windowing in (Sessions, Tumbling):
        with pytest.raises(ValueError, match="positive"):
            windowing(timedelta(0))


@pytest.mark.parametrize("copies", [0, 750])
def test_hot_key_is_split_into_small_slices(spark, many_cuts, copies):
    sliced = ordered.slice_in_order(
        make_skewed_df(spark, copies), ["key"], ["t", "value"]
    )
    slice_sizes_df = sliced.rows.groupBy("key", ordered.SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 150

    lagged_df = sliced.with_previous().select(
        "key", "t", "value", "copies", "previous.value"
    )
    sorted_rows = sorted(
        set(make_skewed_rows(copies)),
        key=lambda row: (*row[:2], row[2] is not None, row[2]),
    )
    expected = [
        (
            *row,
            copies if row[2] is None else 1,
            previous[2] if previous[0] == row[0] else None,
        )
        for previous, row in pairwise([(None,), *sorted_rows])
    ]
    assert_same_rows(lagged_df, expected)


def test_slice_boundaries_are_downsampled_to_fit_broadcast_limit(
    spark, many_cuts, monkeypatch
):
    monkeypatch.setattr(ordered, "BROADCAST_BYTES", 500)
    sliced = ordered.slice_in_order(make_skewed_df(spark, 0), ["key"], ["t", "value"])
    assert 0 < sliced.rows.agg(F.max(ordered.SLICE)).first()[0] <= 32
    assert sliced.with_previous().filter(col("previous").isNull()).count() == 51


@pytest.mark.parametrize("keys", [1, 50_000])
def test_ordering_scales_partition_count_with_input_size(spark, keys):
    num_rows = 3_000_000
    df = spark.range(num_rows).withColumn("key", col("id") % keys)
    is_consecutive = col("id") - col("previous.id") == keys
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        lagged_df = ordered.slice_in_order(df, ["key"], ["id"]).with_previous()
        counts_df = lagged_df.groupBy(spark_partition_id()).agg(
            count("*"), count_if(is_consecutive)
        )
        _, partition_sizes, consecutive_counts = zip(*counts_df.collect())
    assert (sum(partition_sizes), sum(consecutive_counts)) == (
        num_rows,
        num_rows - keys,
    )
    assert max(partition_sizes) < num_rows / 4


@pytest.fixture
def many_tasks(many_cuts, monkeypatch):
    """Lower the rows per task so small tables are partitioned like large ones."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize(
    "query, statement",
    [
        (fleet.ride_stops, fleet.STOPS_SQL),
        (windows.group_points, windows.POINT_LISTS_SQL),
        (windows.sessions_closed_by_dropoff, windows.DROPOFF_SESSIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_with_many_partitions(
    spark, data, many_tasks, query, statement
):
    assert_matches_sql(query(spark, data["awkward"]), statement, data["awkward"])


def test_ranking_is_distributed_across_partitions(spark, many_tasks):
    ranked_df = with_rank(spark.range(2000), "rank", ["id"])
    assert_same_rows(ranked_df, [(value, value + 1) for value in range(2000)])
    assert (
        len(ranked_df.groupBy(spark_partition_id()).agg(F.max("rank")).collect()) > 10
    )


def test_session_chunks_have_requested_size(spark, many_cuts):
    df = make_skewed_df(spark, 20).filter(col("key") == "large")
    chunks_df = session_chunks(
        df, ["key"], ["t", "value"], 60 * MINUTE, ["value"], size=7
    )
    values = collect_rows(df.orderBy("t", "value").select(struct("value")))
    expected = [
        (n, [value for (value,) in batch])
        for n, batch in enumerate(batched(values, 7), 1)
    ]
    assert_same_rows(chunks_df.select("chunk_no", "records"), expected)


@pytest.mark.parametrize("inline", [4096, 3], ids=["inlined", "joined"])
@pytest.mark.parametrize("stretch", [1, 10**15])
def test_with_max_before_matches_reference(spark, inline, stretch):
    rng = random.Random(2)
    entries = [
        (rng.randrange(-50, 50) * stretch, rng.randrange(1000)) for _ in range(40)
    ]
    entries = [
        (position, value + position // stretch * 30) for position, value in entries
    ]
    probes = [
        -(2**63),
        2**63 - 1,
        *(probe * stretch + offset for probe in range(-55, 55) for offset in (0, 1)),
    ]
    lookup_df = make_df(spark, "position long, value long", [*entries, (0, None)])
    probes_df = make_df(spark, "at long", [(probe,) for probe in probes])
    result_df = with_max_before(probes_df, "highest", col("at"), lookup_df, inline)
    expected = [
        max((value for position, value in entries if position < probe), default=None)
        for probe in probes
    ]
    assert_same_rows(result_df, zip(probes, expected))


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-40, 90) for _ in range(size)]
        for size in (*range(1, 30), 900)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    result_df = exact_median(
        make_df(spark, "key long, value long", rows), ["key"], "value", 10
    )
    medians = {
        size: float(statistics.median(values)) for size, values in groups.items()
    }
    assert_same_rows(
        result_df, [(size, size, median) for size, median in medians.items()]
    )


def test_ranks_are_unique_and_consecutive(spark, many_cuts):
    values = random.Random(4).sample(range(10**6), 800)
    df = make_df(spark, "value long", [(value,) for value in values])
    ranked_df = with_rank(df, "rank", ["value"])
    assert_same_rows(
        ranked_df, [(value, rank) for rank, value in enumerate(sorted(values), 1)]
    )


def test_group_totals_are_added_to_every_row(spark):
    result_df = with_group_totals(
        make_skewed_df(spark, 5), ["key"], {"size": measures.count()}, ["value"]
    )
    by_key = groupby(sorted(row[0] for row in make_skewed_rows(5)))
    sizes = {key: len(list(members)) for key, members in by_key}
    assert_same_rows(result_df, [(*row, sizes[row[0]]) for row in make_skewed_rows(5)])


def test_session_rule_receives_key_window_and_ordered_rows(spark):
    def concat_letters(session, batches):
        letters = "".join(
            letter for batch in batches for letter in batch["letter"].to_pylist()
        )
        yield f"{session.key[0]}:{letters}", session.window_end - session.window_start

    seconds = {"c": 2, "a": 0, "d": 12, "b": 1}
    rows = [
        (key, offset * 10**6, letter)
        for key in "xy"
        for letter, offset in seconds.items()
    ]
    events_df = make_df(spark, "key string, t timestamp, letter string", rows)
    tagged_df = tag_sessions(events_df, ["key"], "t", 10 * SECOND)
    schema = struct_of(word=StringType(), length=LongType())
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        words_df = apply_session_rule(
            tagged_df, ["key"], ["t"], concat_letters, schema
        ).select(*schema.names)
        expected = [("abc", 12 * 10**6), ("d", 10 * 10**6)]
        assert_same_rows(
            words_df, [(f"{key}:{word}", n) for key in "xy" for word, n in expected]
        )


def downsample_sessions(sessions: list[list[dict]]) -> list[tuple]:
    downsampled = []
    for session in sessions:
        window = session[0]["ride_id"], session[0]["t"], session[-1]["t"] + awkward.GAP
        samples = []
        for row in session:
            if not samples or row["t"] >= samples[-1][1] + awkward.MINUTE:
                samples.append([row["message_id"], row["t"], 0])
            samples[-1][2] += 1
        downsampled += [
            (*window, sample_no, *row) for sample_no, row in enumerate(samples, 1)
        ]
    return downsampled


@pytest.mark.parametrize("tables", ["awkward", "medium", "empty"])
@pytest.mark.parametrize("crowded, block", [(5000, 20), (3, 20), (3, 2)])
def test_downsampling_matches_reference_with_and_without_blocks(
    spark, data, monkeypatch, tables, crowded, block
):
    monkeypatch.setattr(thinning, "CROWDED_ROWS", crowded)
    monkeypatch.setattr(thinning, "SPACINGS_PER_BLOCK", block)
    expected = downsample_sessions(
        brute_force.sessions(brute_force.points(data[tables]))
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        assert_same_rows(windows.session_custom_rule(spark, data[tables]), expected)
