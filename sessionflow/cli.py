"""Command-line interface for the file-based ride statistics job."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from sessionflow.rides.job import RideStatsJob
from sessionflow.schemas import SESSION_GAP
from sessionflow.sources.storage import create_scratch_folder

_STREAM_OPTIONS = (
    "checkpoint",
    "more_to_come",
    "delay",
    "files_per_step",
    "bytes_per_step",
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the command-line options."""
    parser = argparse.ArgumentParser(
        prog="sessionflow",
        description="Split taxi rides into sessions and write one JSON summary per session.",
    )
    parser.add_argument(
        "--input",
        "--input_filename",
        required=True,
        help="pattern of the text files to read",
    )
    parser.add_argument(
        "--output", "--output_filename", required=True, help="folder for the summaries"
    )
    parser.add_argument(
        "--quarantine",
        help="folder for bad lines; without it, a bad line fails the job",
    )
    parser.add_argument(
        "--gap",
        type=seconds,
        default=SESSION_GAP,
        help="seconds of silence that end a session",
    )
    parser.add_argument(
        "--free-form-times",
        action="store_true",
        help="also accept timestamps that are not ISO",
    )
    parser.add_argument(
        "--merge",
        action="store_true",
        help="share the output folders with other merging runs",
    )

    streaming_group = parser.add_argument_group("streaming")
    streaming_group.add_argument(
        "--streaming", action="store_true", help="read the files as a stream"
    )
    streaming_group.add_argument(
        "--checkpoint", help="folder that keeps the progress for a later run"
    )
    streaming_group.add_argument(
        "--more-to-come",
        action="store_true",
        help="keep the last sessions open for a later run",
    )
    streaming_group.add_argument(
        "--delay",
        type=seconds,
        help="close sessions this many seconds behind the newest point",
    )
    batch_limit_group = streaming_group.add_mutually_exclusive_group()
    batch_limit_group.add_argument(
        "--files-per-step", type=int, help="most files to read in one step"
    )
    batch_limit_group.add_argument(
        "--bytes-per-step", type=int, help="most bytes to read in one step"
    )

    options = parser.parse_args(argv)
    for name in _STREAM_OPTIONS:
        if not options.streaming and getattr(options, name) != parser.get_default(name):
            parser.error(f"--{name.replace('_', '-')} needs --streaming")
    if options.more_to_come and not options.checkpoint:
        parser.error("--more-to-come needs a --checkpoint to keep the open sessions in")
    if options.merge and options.checkpoint:
        parser.error("a run with --merge starts afresh, and so takes no --checkpoint")
    return options


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def run(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    """Run the job configured by ``options`` and return its counters."""
    job = RideStatsJob(
        spark,
        options.input,
        options.output,
        quarantine=options.quarantine,
        gap=options.gap,
        free_form_times=options.free_form_times,
    )
    run_once = partial(_run_once, options)
    return job.run_merging(run_once) if options.merge else run_once(job)


def _run_once(options: argparse.Namespace, job: RideStatsJob) -> dict[str, int]:
    if not options.streaming:
        return job.run_batch()
    return job.run_stream(
        options.checkpoint or create_scratch_folder(job.spark, "checkpoint").path,
        more_to_come=options.more_to_come,
        delay=options.delay,
        files_per_step=options.files_per_step,
        bytes_per_step=options.bytes_per_step,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and print its counters as one line of JSON."""
    options = parse_arguments(argv)
    logging.basicConfig()
    logging.getLogger("sessionflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("sessionflow").getOrCreate()
    print(json.dumps(run(spark, options)))
