"""Event-time session analytics on Spark tables and streams."""

from sessionflow.operators import measures
from sessionflow.operators.audit import ExpectedRange, describe_records
from sessionflow.operators.rules import apply_session_rule
from sessionflow.operators.sessions import tag_sessions
from sessionflow.operators.summary import EventLog, summarize, summary_records
from sessionflow.operators.watermarks import Watermark
from sessionflow.operators.windows import AllTime, Sessions, Tumbling
from sessionflow.rides.job import RideStatsJob
from sessionflow.rides.stats import ride_stats
from sessionflow.sources.feed import Feed
from sessionflow.sources.storage import Folder
from sessionflow.sources.text_files import read_lines, read_numbered_lines, stream_lines

__all__ = [
    "AllTime",
    "EventLog",
    "ExpectedRange",
    "Feed",
    "Folder",
    "RideStatsJob",
    "Sessions",
    "Tumbling",
    "Watermark",
    "apply_session_rule",
    "describe_records",
    "measures",
    "read_lines",
    "read_numbered_lines",
    "ride_stats",
    "stream_lines",
    "summarize",
    "summary_records",
    "tag_sessions",
]
