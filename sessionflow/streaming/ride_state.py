"""Streaming jobs that track each ride's current state and trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, unix_micros, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from sessionflow.functions.times import floor_time, micros, seconds_between, shift
from sessionflow.operators.lookup import with_next_event
from sessionflow.operators.measures import count, min_measure, partial_aggregates
from sessionflow.operators.salting import salted_join
from sessionflow.operators.watermarks import Watermark
from sessionflow.rides.points import RIDE_KEY, TIME_COLUMN, has_status, get_valid_points
from sessionflow.rides.trips import (
    MAX_TRIP_DURATION,
    ROUTE_COLUMNS,
    endpoint_measures,
    priced_trips,
)
from sessionflow.schemas import DROPOFF, PICKUP, struct_of
from sessionflow.sources.feed import Feed
from sessionflow.sources.storage import Folder
from sessionflow.sources.tables import MicroBatchLog, build_partition_filter
from sessionflow.streaming.runner import (
    StreamJob,
    append_to_table,
    start_foreach_batch,
    upsert_to_table,
)

MATCH_SCHEMA = struct_of(
    ride_id=StringType(),
    pickup_time=TimestampType(),
    dropoff_time=TimestampType(),
    duration=DoubleType(),
)

_TRIP_ENDPOINT_SCHEMA = struct_of(
    ride_id=StringType(),
    event_time=TimestampType(),
    drops_off=BooleanType(),
    period=LongType(),
)


def start_current_state(feed: Feed, folder: Folder) -> StreamJob:
    """Upsert each ride's latest status, position and meter reading, regardless of arrival order."""
    measures = {
        "first": min_measure(TIME_COLUMN),
        "last": endpoint_measures("meter_reading")["last"],
        "n": count(),
    }
    last_point = col("last")
    rides = (
        get_valid_points(feed.deliveries())
        .groupBy(*RIDE_KEY)
        .agg(*partial_aggregates(measures))
    )
    state_columns = ("ride_status", "latitude", "longitude", "meter_reading")
    state = rides.select(
        *RIDE_KEY,
        col("first").alias("first_time"),
        last_point[TIME_COLUMN].alias("last_time"),
        *(last_point[name].alias(name) for name in state_columns),
        col("n").alias("count"),
    )
    return upsert_to_table(state, folder, *RIDE_KEY)


def start_fare_check(
    feed: Feed,
    folder: Folder,
    usual_fares: DataFrame,
    watermark: Watermark | None = None,
) -> StreamJob:
    """Append each completed trip, enriched with its route's ``past_trips`` and ``usual_fare``.

    By default this waits for the end of the feed, so that nothing is dropped as late. For an
    unbounded feed, pass ``feed.own_watermark()`` or a delay as the ``watermark``. Historically busy
    routes are salted, as they are likely to be hot keys again.
    """
    points = (watermark or feed.wait_for_end()).attach(
        get_valid_points(feed.deliveries()), TIME_COLUMN
    )
    trips = salted_join(
        priced_trips(points), usual_fares, ROUTE_COLUMNS, "past_trips", how="left"
    )
    trip_fares = trips.select(
        *RIDE_KEY, "pickup_time", "fare", "past_trips", "usual_fare"
    )
    return append_to_table(trip_fares.fillna({"past_trips": 0}), folder)


def start_trip_matching(
    feed: Feed, folder: Folder, within: timedelta = MAX_TRIP_DURATION
) -> StreamJob:
    """Match each pickup to the ride's first dropoff at most ``within`` later, if there is one.

    A pickup is written immediately and updated when a dropoff, or an earlier one, arrives, however
    late. A stream-stream join would pair every pickup of a hot key with every dropoff. Instead,
    trip endpoints are partitioned by period, and a micro-batch reads only its own and adjacent periods.
    """
    endpoint_log = MicroBatchLog(folder / "state", _TRIP_ENDPOINT_SCHEMA, ["period"])
    matches = MicroBatchLog(folder / "output", MATCH_SCHEMA)
    nearby_periods = array(
        *(col("period") + offset * micros(within) for offset in (-1, 0, 1))
    )

    def match_trips(points: DataFrame, batch_id: int) -> None:
        endpoint_log.append(batch_id, points.distinct())
        new_events = endpoint_log.at(batch_id)
        lookup_keys = new_events.select(
            *RIDE_KEY, explode(nearby_periods).alias("period")
        )
        history = endpoint_log.before(batch_id).filter(
            build_partition_filter(lookup_keys, "period")
        )
        prior_events = history.join(
            lookup_keys.distinct(), [*RIDE_KEY, "period"], "semi"
        ).select(new_events.columns)
        events = new_events.withColumn("new", lit(True)).union(
            prior_events.withColumn("new", lit(False))
        )

        dropoff = when(col("drops_off"), struct(TIME_COLUMN, "new"))
        paired = with_next_event(events, "next", RIDE_KEY, TIME_COLUMN, dropoff).filter(
            ~col("drops_off")
        )
        match = when(
            col("next")[TIME_COLUMN] <= shift(TIME_COLUMN, within), col("next")
        )
        changed = paired.filter(col("new") | match["new"])
        updates = changed.select(
            *RIDE_KEY,
            TIME_COLUMN,
            match[TIME_COLUMN],
            seconds_between(TIME_COLUMN, match[TIME_COLUMN]),
        )
        matches.append(batch_id, updates.toDF(*MATCH_SCHEMA.names))

    trip_events = get_valid_points(
        feed.deliveries().filter(col("ride_status").isin(PICKUP, DROPOFF))
    )
    period = unix_micros(floor_time(TIME_COLUMN, within)).alias("period")
    endpoints = trip_events.select(
        *RIDE_KEY, TIME_COLUMN, has_status(DROPOFF).alias("drops_off"), period
    )
    query = start_foreach_batch(endpoints, folder, match_trips)
    return StreamJob(query, lambda: matches.latest([*RIDE_KEY, "pickup_time"]))
