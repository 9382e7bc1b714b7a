"""Test the command-line interface for corpus queries."""

from sessionflow.llm.__main__ import main
from tests.llm.corpus import stored


def test_runs_named_query_and_writes_output(spark, data, tmp_path):
    output = str(tmp_path / "documents.parquet")
    main(["pseudonymized_documents", "--data", data["small"], "--output", output])
    folders = str(tmp_path), data["small"]
    output_ids, input_ids = (
        sorted(stored(folder, "documents", "doc_id")) for folder in folders
    )
    assert output_ids == input_ids
