"""Map-side pre-aggregation of a stream before it is shuffled to a stateful function."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate_per_task(
    df: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Partially aggregate rows by ``keys`` in each task, using "min", "max" or "sum" per column.

    Spark does not allow an aggregation before a stateful function, so every row of a hot key would
    otherwise be shuffled to one task. This is stateless, so a key can still have several rows.
    """
    df = df.select(*keys, *aggregations)
    result_columns = [
        *keys,
        *(f"{column}_{function}" for column, function in aggregations.items()),
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            aggregated = groups.aggregate(list(aggregations.items())).select(
                result_columns
            )
            yield from aggregated.rename_columns(batch.schema.names).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())
