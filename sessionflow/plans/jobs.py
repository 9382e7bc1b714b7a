"""Variants of the ride summary job: DataFrame transform, file-based batch and streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sessionflow import RideStatsJob, cli
from sessionflow.plans import sql_parts as sql
from sessionflow.plans.inputs import write_capture_files, split_by_file_name
from sessionflow.rides import stats
from sessionflow.rides.publishing import local_time_report
from sessionflow.sources import datasets
from sessionflow.sources.storage import Folder, create_scratch_folder
from sessionflow.sources.tables import publish_table
from sessionflow.sources.text_files import write_captures, write_json_lines

STEP_BYTES_PER_CORE = 128 << 20


def ride_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ride session in the captured lines, quarantining invalid lines."""
    return stats.ride_stats(
        datasets.ride_lines(spark, data_dir), quarantine=_write_quarantine
    )


RIDE_SUMMARIES_SQL = f"""
WITH {sql.LINES_CTE}
SELECT {sql.summary_columns()} FROM {sql.sessionize("valid")} GROUP BY ride_id, session_no
"""


def ride_stats_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ride session, also accepting timestamps with non-ISO date formats."""
    lines = datasets.ride_lines(spark, data_dir)
    return stats.ride_stats(lines, quarantine=_write_quarantine, free_form_times=True)


def ride_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the capture text files and return its output."""
    capture_dir = write_capture_files(datasets.ride_lines(spark, data_dir))
    return _run_job(capture_dir, create_scratch_folder(spark, "batch-job"))


def ride_stats_stream(
    spark: SparkSession, data_dir: str, step_bytes_per_core: int = STEP_BYTES_PER_CORE
) -> DataFrame:
    """Stream the capture files in size-limited micro-batches and return the job's output."""
    capture_dir = write_capture_files(datasets.ride_lines(spark, data_dir))
    batch_size_option = f"--bytes-per-step={step_bytes_per_core * spark.sparkContext.defaultParallelism}"
    return _run_job(
        capture_dir,
        create_scratch_folder(spark, "stream-job"),
        "--streaming",
        batch_size_option,
    )


def ride_stats_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream half the files, restart from the checkpoint with the rest, and return the output."""
    work_dir = create_scratch_folder(spark, "restarted-job")
    input_dir = work_dir / "inbox"
    options = ("--streaming", f"--checkpoint={work_dir.path}/checkpoint")
    first_half, second_half = split_by_file_name(datasets.ride_lines(spark, data_dir))
    write_captures(first_half, (input_dir / "earlier").path)
    _run_job(input_dir.path, work_dir, *options, "--more-to-come")
    write_captures(second_half, (input_dir / "later").path)
    return _run_job(input_dir.path, work_dir, *options)


def rerun_into_same_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch run and two streaming runs into one output folder and return the result.

    The runs process the 20-minute captures, the 10-minute captures and all others, in that order.
    """
    lines = datasets.ride_lines(spark, data_dir)
    work_dir = create_scratch_folder(spark, "merged-runs")
    is_20min, is_10min = (
        col("file_name").endswith(f"_{minutes}min.txt") for minutes in (20, 10)
    )
    _run_job(write_capture_files(lines.filter(is_20min)), work_dir, "--merge")
    _run_job(
        write_capture_files(lines.filter(is_10min)), work_dir, "--merge", "--streaming"
    )
    return _run_job(
        write_capture_files(lines.filter(~is_20min & ~is_10min)),
        work_dir,
        "--merge",
        "--streaming",
    )


MERGED_RUNS_SQL = f"""
WITH {sql.LINES_CTE},
dealt AS (
    SELECT *, CASE WHEN ends_with(file_name, '_20min.txt') THEN 1
        WHEN ends_with(file_name, '_10min.txt') THEN 2 ELSE 3 END AS run
    FROM valid),
written AS (
    SELECT run, {sql.summary_columns()} FROM {sql.sessionize("dealt", key="run, ride_id")}
    GROUP BY run, ride_id, session_no)
SELECT * EXCLUDE (run) FROM written
QUALIFY run = max(run) OVER (PARTITION BY ride_id, window_start, window_end)
"""


def ride_stats_strict_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strict-mode job's outcome for each capture file processed independently."""
    output_dir = create_scratch_folder(spark, "per-file") / "summaries"
    return stats.ride_stats_per_file(
        datasets.ride_lines(spark, data_dir), output_dir.path
    )


FILE_VERDICTS_SQL = f"""
WITH {sql.LINES_CTE},
files AS (
    SELECT file_name, min('bad telemetry line: ' || file_name || ': ' || line_no || ': ' || reason
        || ': ' || line_text) AS error
    FROM checked GROUP BY file_name),
written AS (
    SELECT file_name, sum(opens)::BIGINT AS sessions, count(*) AS points
    FROM {sql.sessionize("valid", key="file_name, ride_id")} GROUP BY file_name)
SELECT files.file_name, error IS NULL AS succeeded, sessions, points, error
FROM files LEFT JOIN written ON files.file_name = written.file_name AND error IS NULL
"""


def report_from_summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the batch job's JSON output by the meter's local date and hour into a table."""
    report = local_time_report(ride_stats_job(spark, data_dir))
    return publish_table(
        report, create_scratch_folder(spark, "report") / "by_local_time"
    )


LOCAL_TIME_REPORT_SQL = f"""
SELECT ['hour', 'day', NULL, 'total'][grouping(local_date, local_hour) + 1] AS level,
    local_date, local_hour, count(*) AS sessions, coalesce(sum("count"), 0)::BIGINT AS points,
    avg(duration) AS mean_duration, max(duration) AS max_duration
FROM (
    SELECT *, min_timestamp[1:10]::DATE AS local_date, min_timestamp[12:13]::INT AS local_hour
    FROM ({RIDE_SUMMARIES_SQL}))
GROUP BY ROLLUP (local_date, local_hour)
"""


def _write_quarantine(bad_lines: DataFrame) -> None:
    quarantine_dir = (
        create_scratch_folder(bad_lines.sparkSession, "ride-stats") / "quarantine"
    )
    write_json_lines(bad_lines, quarantine_dir.path)


def _run_job(input_pattern: str, work_dir: Folder, *options: str) -> DataFrame:
    """Run the CLI in quarantine mode and read back all summaries in ``work_dir``."""
    output_dir = (work_dir / "summaries").path
    quarantine_dir = (work_dir / "quarantine").path
    path_options = (
        f"--input={input_pattern}",
        f"--output={output_dir}",
        f"--quarantine={quarantine_dir}",
    )
    cli.run(work_dir.spark, cli.parse_arguments([*path_options, *options]))
    return RideStatsJob(work_dir.spark, input_pattern, output_dir).summaries()
