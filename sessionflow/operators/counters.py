"""Named counters collected while a job runs, without an extra pass over the data."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if
from pyspark.sql.streaming.listener import StreamingQueryProgress

logger = logging.getLogger(__name__)


class Counters:
    """Counts the rows matching each of ``conditions`` in one run of a batch or streaming query.

    The counters are Spark observed metrics, so query listeners also receive them under ``name``.
    Like all metrics, they can double-count rows if a stage is retried.
    """

    def __init__(self, name: str, **conditions: Column) -> None:
        self.name = name
        self._conditions = conditions
        self._observation = Observation(name)

    def columns(self) -> list[Column]:
        """Return one aggregate expression per counter."""
        return [
            count_if(condition).alias(counter)
            for counter, condition in self._conditions.items()
        ]

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the counters to ``df`` as observed metrics, leaving its rows unchanged."""
        return df.observe(
            self.name if df.isStreaming else self._observation, *self.columns()
        )

    def report(self) -> dict[str, int]:
        """Log and return the counts. Call this after an action on the observed DataFrame."""
        counts = dict.fromkeys(self._conditions, 0) | self._observed()
        logger.info("%s: %s", self.name, counts)
        return counts

    def in_step(self, progress: StreamingQueryProgress) -> dict[str, int]:
        """Return the counts for one micro-batch of the observed stream."""
        metrics = progress.observedMetrics.get(self.name)
        return {name: metrics[name] if metrics else 0 for name in self._conditions}

    def _observed(self) -> dict[str, int]:
        try:
            return self._observation.get
        except Py4JJavaError as error:
            # Spark prunes a stage that turns out to be empty, which also drops its metrics.
            if error.java_exception.getClass().getSimpleName() != "AssertionError":
                raise
            return {}
