"""Tests for the file-to-file job and its CLI, using synthetic text files."""

import gzip
import json
import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sessionflow import RideStatsJob, cli, read_lines, ride_stats, stream_lines
from sessionflow.rides.stats import ride_stats_per_file
from sessionflow.schemas import SUMMARY_SCHEMA
from sessionflow.sources.text_files import read_numbered_lines, write_captures
from tests.awkward import GAP, HOUR, SECOND, START, point
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df, setting


def write_lines(path: Path, *lines: dict | str) -> None:
    path.parent.mkdir(exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_text("".join(f"{text}\n" for text in texts))


def written(output_dir: Path) -> list[dict]:
    files = sorted(output_dir.glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def make_job(spark, base_dir: Path, quarantine: bool = True) -> RideStatsJob:
    quarantine_path = str(base_dir / "bad") if quarantine else None
    return RideStatsJob(
        spark, str(base_dir / "in" / "*.txt"), str(base_dir / "out"), quarantine_path
    )


@pytest.mark.parametrize(
    "mode", [[], ["--streaming", "--files-per-step", "1"]], ids=str
)
def test_cli_writes_summaries_and_quarantines_bad_lines(spark, tmp_path, capsys, mode):
    write_lines(
        tmp_path / "in/a.txt",
        point(time=START + 800 * SECOND),
        "",
        point(timestamp="no clock"),
    )
    write_lines(
        tmp_path / "in/b.txt", point(ride_status=None), point(time=START + 400 * SECOND)
    )
    write_lines(tmp_path / "in/other.log", point("not matched"))
    paths = {"--input": "in/*.txt", "--output": "out", "--quarantine": "bad"}
    cli.main([*mode, *(f"{flag}={tmp_path / path}" for flag, path in paths.items())])

    counters = json.loads(capsys.readouterr().out)
    assert counters == {"correct_timestamps": 3, "wrong_timestamps": 1, "bad_lines": 2}
    (summary,) = written(tmp_path / "out")
    assert list(summary) == SUMMARY_SCHEMA.names
    assert (summary["init_status"], summary["count"], summary["duration"]) == (
        None,
        3,
        800.0,
    )
    quarantined = {
        (line["file_name"], line["reason"]) for line in written(tmp_path / "bad")
    }
    assert quarantined == {("a.txt", "blank"), ("a.txt", "bad_timestamp")}


@pytest.mark.parametrize("extra", [["--delay", "0"], ["--streaming", "--more-to-come"]])
def test_cli_rejects_incompatible_options(extra):
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            ["--input_filename", "in", "--output_filename", "out", *extra]
        )


def test_failed_strict_job_leaves_no_output_and_can_be_rerun(spark, tmp_path):
    write_lines(tmp_path / "in/a.txt", point(), "{}")
    job = make_job(spark, tmp_path, quarantine=False)
    with pytest.raises(PySparkException, match="a.txt: missing_field"):
        job.run_batch()
    assert [path.name for path in tmp_path.iterdir()] == ["in"]

    write_lines(tmp_path / "in/a.txt", point())
    assert job.run_batch()["correct_timestamps"] == 1
    with pytest.raises(FileExistsError):
        job.run_batch()
    assert len(written(tmp_path / "out")) == 1


def test_strict_stream_fails_on_bad_line(spark, tmp_path):
    write_lines(tmp_path / "in/a.txt", point(), "{}")
    with pytest.raises(PySparkException, match="a.txt: missing_field"):
        make_job(spark, tmp_path, quarantine=False).run_stream(str(tmp_path / "state"))
    assert not spark.streams.active


def test_restart_does_not_lose_split_or_duplicate_sessions(spark, tmp_path):
    job = make_job(spark, tmp_path)
    checkpoint = str(tmp_path / "state")
    write_lines(tmp_path / "in/a.txt", point(), point(time=START + 800 * SECOND), "")
    assert job.run_stream(checkpoint, more_to_come=True)["correct_timestamps"] == 2
    assert written(tmp_path / "out") == []

    write_lines(
        tmp_path / "in/b.txt",
        point(time=START + 400 * SECOND),
        point("long ago", -HOUR),
        "{}",
    )
    os.utime(tmp_path / "in/b.txt", (0, 0))
    assert job.run_stream(checkpoint)["correct_timestamps"] == 4
    files = sorted(tmp_path.glob("[ob]*/part-*"))
    assert job.run_stream(checkpoint)["correct_timestamps"] == 4
    assert sorted(tmp_path.glob("[ob]*/part-*")) == files
    assert_same_rows(
        job.summaries().select("ride_id", "count"), [("ride", 3), ("long ago", 1)]
    )
    assert sorted(line["line_text"] for line in written(tmp_path / "bad")) == ["", "{}"]

    write_lines(tmp_path / "in/c.txt", point("after the end"))
    with pytest.raises(PySparkException, match="already ended"):
        job.run_stream(checkpoint)


def test_counters_accumulate_across_micro_batches_and_runs(spark, tmp_path):
    job = make_job(spark, tmp_path)
    checkpoint = str(tmp_path / "state")
    with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "4"):
        for run in range(2):
            for step in range(5):
                write_lines(
                    tmp_path / f"in/{run}{step}.txt",
                    point(),
                    point(timestamp="no clock"),
                    "",
                    "",
                )
            counters = job.run_stream(
                checkpoint, more_to_come=run == 0, files_per_step=1
            )
    assert counters == {
        "correct_timestamps": 10,
        "wrong_timestamps": 10,
        "bad_lines": 30,
    }
    assert len(written(tmp_path / "bad")) == 30


def test_rejects_existing_output_with_new_checkpoint(spark, tmp_path):
    job = make_job(spark, tmp_path, quarantine=False)
    write_lines(tmp_path / "in/a.txt", point())
    job.run_stream(str(tmp_path / "state"))
    write_lines(tmp_path / "in/a.txt", point("would be lost"))
    with pytest.raises(FileExistsError, match="in use"):
        job.run_stream(str(tmp_path / "new state"))
    with pytest.raises(FileExistsError, match="without merging"):
        job.run_merging(RideStatsJob.run_batch)


def test_merge_runs_upsert_into_shared_output_idempotently(spark, tmp_path):
    job = make_job(spark, tmp_path)
    path_args = [
        f"--input={job.input}",
        f"--output={job.output}",
        f"--quarantine={job.quarantine}",
    ]

    def run_merge(*mode: str) -> list[Path]:
        cli.run(spark, cli.parse_arguments([*path_args, "--merge", *mode]))
        return sorted(tmp_path.rglob("part-*"))

    write_lines(tmp_path / "in/a.txt", point("stays"), point("replaced"), "")
    run_merge()
    write_lines(
        tmp_path / "in/a.txt",
        point("replaced"),
        point("replaced"),
        point("added"),
        "{}",
    )
    assert run_merge("--streaming") == run_merge()
    expected = [("stays", 1), ("replaced", 2), ("added", 1)]
    assert_same_rows(job.summaries().select("ride_id", "count"), expected)


@pytest.mark.parametrize("pattern", ["in/*.txt", "in"])
@pytest.mark.parametrize("read", [read_lines, read_numbered_lines, stream_lines])
def test_readers_reject_file_names_that_spark_would_skip(
    spark, tmp_path, read, pattern
):
    for name in ("a.txt", "_SUCCESS", ".b.txt.crc"):
        write_lines(tmp_path / "in" / name, point())
    read(spark, str(tmp_path / pattern))
    write_lines(tmp_path / "in/_x.txt", point())
    with pytest.raises(ValueError, match="_x.txt"):
        read(spark, str(tmp_path / pattern))


def test_round_trip_preserves_bom_on_first_line(spark, tmp_path):
    with_bom = f"\ufeff{json.dumps(point('marked'))}"
    plain = json.dumps(point())
    lines_by_file = {
        "a": [with_bom, with_bom, plain],
        "b": [with_bom],
        "c": [plain, with_bom],
    }
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    lines = make_df(spark, "file_name string, line_no long, line_text string", rows)
    write_captures(lines, str(tmp_path / "in"))
    assert_same_rows(read_numbered_lines(spark, str(tmp_path / "in")), rows)

    job = RideStatsJob(spark, *(str(tmp_path / name) for name in ("in", "out", "bad")))
    assert job.run_batch()["bad_lines"] == 4
    assert_same_rows(
        job.summaries(),
        collect_rows(ride_stats(lines, quarantine=lambda invalid_df: None)),
    )


def test_watermark_delay_emits_closed_sessions_before_input_ends(
    spark, tmp_path, caplog
):
    max_time = START + GAP + HOUR
    write_lines(
        tmp_path / "in/a.txt",
        point("closed"),
        point("open", START + SECOND),
        point("new", max_time),
    )
    job = make_job(spark, tmp_path, quarantine=False)
    job.run_stream(str(tmp_path / "state"), more_to_come=True, delay=timedelta(hours=1))
    assert collect_rows(job.summaries().select("ride_id")) == [("closed",)]

    write_lines(tmp_path / "in/b.txt", point("too late"))
    job.run_stream(str(tmp_path / "state"), delay=timedelta(hours=1))
    assert_same_rows(
        job.summaries().select("ride_id"), [("closed",), ("open",), ("new",)]
    )
    assert "at least 1 points overstayed the delay and were dropped" in caplog.messages


def test_stream_requires_watermark(spark, tmp_path):
    with pytest.raises(ValueError, match="watermark"):
        ride_stats(stream_lines(spark, str(tmp_path)))


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [f"line {n}" * (n % 4) for n in range(300)],
        "short.txt": ["", "end"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        assert_same_rows(
            read_numbered_lines(spark, str(tmp_path)),
            [
                (name, *line)
                for name, lines in files.items()
                for line in enumerate(lines, 1)
            ],
        )


def test_only_valid_files_produce_output(spark, tmp_path):
    valid_line = json.dumps(point())
    rows = [("good", 1, valid_line), ("bad", 1, valid_line), ("bad", 2, "")]
    lines = make_df(spark, "file_name string, line_no long, line_text string", rows)
    ride_stats_per_file(lines, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.glob("out/file_name=*")] == [
        "file_name=good"
    ]
    (summary,) = written(tmp_path / "out/file_name=good")
    assert list(summary) == SUMMARY_SCHEMA.names
