"""Broadcast this package's objects to executors that don't have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast ``value`` along with its class definitions. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    A plain broadcast pickles classes by reference, so it would not include their definitions.
    """

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)
