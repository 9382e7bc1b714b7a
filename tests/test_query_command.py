"""Tests for the CLI that runs the built-in queries."""

import inspect

import pytest

from sessionflow.plans import cli, quality
from tests.compare import assert_matches_sql


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, query in cli.discover_queries().items():
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
        assert f"  {name}\n      {query.__doc__.splitlines()[0]}" in help_text


def test_writes_result_and_rejects_existing_output(spark, data, tmp_path):
    output = str(tmp_path / "silences")
    arguments = ["ride_silences", "--data", data["small"], "--output", output]
    cli.main(arguments)
    assert_matches_sql(spark.read.parquet(output), quality.SILENCES_SQL, data["small"])
    with pytest.raises(SystemExit):
        cli.main(arguments)
