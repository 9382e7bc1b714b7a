"""Accumulate a streaming query's counters across micro-batches and restarts."""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import suppress
from threading import Condition

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from sessionflow.sources.storage import Folder

logger = logging.getLogger(__name__)

_UNCOUNTED_STEPS = "uncounted_steps"
_TIMEOUT_SECONDS = 60


class StreamTotals(StreamingQueryListener):
    """Listener that persists running totals of ``extract_counts``, keyed by micro-batch ID.

    Keep ``folder`` next to the query's checkpoint so that totals resume after a restart. If a run
    fails between a micro-batch's commit and its progress event, ``uncounted_steps`` records it.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        extract_counts: Callable[[StreamingQueryProgress], Mapping[str, int]],
    ) -> None:
        self.query_name = f"{name}_{uuid.uuid4().hex}"
        self._name = name
        self._folder = folder
        self._counts_of = extract_counts
        self._run_id, self._changed = None, Condition()
        self._step, self._totals = self._stored()

    def report(self, query: StreamingQuery) -> dict[str, int]:
        """Log and return the totals through the last micro-batch that ``query`` completed."""
        batch_ids = [
            progress.batchId
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        last_batch_id = max(batch_ids, default=-1)
        with self._changed:
            if not self._changed.wait_for(
                lambda: self._step >= last_batch_id, _TIMEOUT_SECONDS
            ):
                raise TimeoutError(
                    f"Spark did not report step {last_batch_id} of {self._name}"
                )
            totals = dict(self._totals)
        logger.info("%s: %s", self._name, totals)
        return totals

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        batch_id = event.progress.batchId
        if event.progress.name != self.query_name or batch_id <= self._step:
            return
        with self._changed:
            self._totals.update(self._counts_of(event.progress))
            if missed_batches := batch_id - self._step - 1:
                self._totals[_UNCOUNTED_STEPS] += missed_batches
            self._step = batch_id
            self._changed.notify_all()
            (self._folder / f"{batch_id:012d}").write_bytes(
                json.dumps(self._totals).encode()
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._folder.spark.streams.removeListener(self)

    def _stored(self) -> tuple[int, Counter]:
        """Load the latest persisted micro-batch ID and totals, skipping partially written files."""
        for path in reversed((self._folder / "[0-9]*").matches()):
            with suppress(json.JSONDecodeError):
                totals = json.loads(Folder(self._folder.spark, path).read_bytes())
                return int(path.rsplit("/", 1)[1]), Counter(totals)
        return -1, Counter()
