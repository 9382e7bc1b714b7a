"""Task functions are serialized with all the code they need, so executors need no package install."""

import io
import pickle

import pytest
from pyspark.core import rdd

from sessionflow.llm import queries


class SparkOnlyUnpickler(pickle.Unpickler):
    """Simulates an executor with only Spark installed. Broadcast variables unpickle to their ids."""

    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "sessionflow"
        ), f"{module}.{name} would have to be installed"
        return int if name == "_from_id" else super().find_class(module, name)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.packed_sequences,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.top_inner_products,
        queries.pseudonymized_documents,
        queries.nearest_neighbours,
    ],
)
def test_task_functions_unpickle_without_sessionflow_installed(
    spark, data, monkeypatch, query
):
    serialized_commands = []
    original_prepare = rdd._prepare_for_python_RDD

    def prepare_spy(context, command):
        serialized_commands.append(original_prepare(context, command))
        return serialized_commands[-1]

    monkeypatch.setattr(rdd, "_prepare_for_python_RDD", prepare_spy)
    query(spark, data["small"])
    assert [
        SparkOnlyUnpickler(io.BytesIO(pickled)).load()
        for pickled, *_ in serialized_commands
    ]
