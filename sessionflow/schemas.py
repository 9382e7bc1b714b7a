"""Explicit schemas and constants for taxi telemetry. Schemas are never inferred."""

from datetime import datetime, timedelta, timezone

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Session inactivity gap: longer than signal loss in a tunnel, shorter than the wait between fares.
SESSION_GAP = timedelta(seconds=480)

# Event time assigned to points with an unparseable timestamp when repair is enabled.
FALLBACK_TIME = datetime(1979, 2, 4, tzinfo=timezone.utc)

# Default range that audits validate event times and windows against.
EXPECTED_FROM = datetime(2023, 1, 1, tzinfo=timezone.utc)
EXPECTED_UNTIL = datetime(2023, 12, 31, tzinfo=timezone.utc)

# Ride statuses, in the order a meter emits them.
PICKUP = "pickup"
ENROUTE = "enroute"
DROPOFF = "dropoff"


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


POINT_SCHEMA = struct_of(
    ride_id=StringType(),
    point_idx=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    timestamp=StringType(),
    meter_reading=DoubleType(),
    meter_increment=DoubleType(),
    ride_status=StringType(),
    passenger_count=LongType(),
)

SUMMARY_SCHEMA = struct_of(
    ride_id=StringType(),
    min_timestamp=StringType(),
    max_timestamp=StringType(),
    init_status=StringType(),
    end_status=StringType(),
    count=LongType(),
    duration=DoubleType(),
    window_start=StringType(),
    window_end=StringType(),
    trigger=StringType(),
)

REJECTED_LINE_SCHEMA = struct_of(
    file_name=StringType(), reason=StringType(), line_text=StringType()
)

CAPTURED_LINE_SCHEMA = struct_of(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

DELIVERY_SCHEMA = StructType(
    [
        *struct_of(
            message_id=LongType(), batch_no=LongType(), publish_time=TimestampType()
        ),
        *POINT_SCHEMA,
    ]
)

FEED_PROGRESS_SCHEMA = struct_of(
    batch_no=LongType(), delivered_at=TimestampType(), watermark_time=TimestampType()
)

TAPPED_ELEMENT_SCHEMA = struct_of(
    element_id=LongType(),
    stage_name=StringType(),
    taxi_point=POINT_SCHEMA,
    assigned_time=TimestampType(),
    assigned_window=struct_of(starts_at=TimestampType(), ends_at=TimestampType()),
    timing_code=IntegerType(),
)
