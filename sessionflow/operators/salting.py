"""Salted joins between rows and their group-level aggregates, for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from sessionflow.operators.measures import Measures, finish, partial_aggregates
from sessionflow.sources.storage import materialize

CROWDED_GROUP = 20_000
BROADCAST_BYTES = 64 << 20


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    *,
    wanted: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` on ``keys`` to the ``groups`` matching ``wanted``, salting the largest groups.

    ``size`` names the row count column of ``groups``. AQE skew handling is unreliable here: it
    measures compressed bytes, and duplicate rows compress to almost nothing. The groups are
    materialized first, so Spark knows their size and can avoid shuffling ``rows`` where possible.
    """
    salt_limit = 4 * get_shuffle_partitions(rows)
    is_skewed = col(size) > CROWDED_GROUP
    flagged = groups.withColumn("_wanted", lit(True) if wanted is None else wanted)
    materialized = materialize(flagged.filter(col("_wanted") | is_skewed))
    lookup = materialized.filter("_wanted").drop("_wanted")

    # Any group outside the top salt_limit holds too small a share of the rows to need salting.
    salt_count = least(ceil(col(size) / CROWDED_GROUP), lit(salt_limit)).alias("_salts")
    hot_keys = (
        materialized.filter(is_skewed)
        .orderBy(desc(size))
        .limit(salt_limit)
        .select(*keys, salt_count)
        .toArrow()
    )
    while hot_keys.num_rows and hot_keys.nbytes > BROADCAST_BYTES:
        hot_keys = hot_keys.slice(0, hot_keys.num_rows // 2)
    if not hot_keys.num_rows:
        return rows.join(lookup, list(keys), how)

    hot_keys_df = broadcast(rows.sparkSession.createDataFrame(hot_keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Hashing the partition ID spreads even duplicate rows, and is stable across task retries.
    num_buckets = coalesce("_salts", lit(1))
    salted = with_salt(
        rows, pmod(xxhash64(*rows.columns, spark_partition_id()), num_buckets)
    )
    replicated = with_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    salt_cols: Sequence[Column | str],
) -> DataFrame:
    """Add to each row the ``measures`` aggregated over all rows with the same non-null ``keys``.

    A window over the keys, or a plain join to the totals, would put a whole group in one task. Here
    a hash of ``salt_cols`` salts the join, and totals are replicated only to the salts present in
    their group, so small groups cost nothing extra.
    """
    # Unlike a modulo, a bitmask is non-nullable. Spark therefore adds no null filter to one side
    # of the join, and both sides can reuse the upstream shuffles.
    mask = 2 ** (2 * get_shuffle_partitions(rows)).bit_length() - 1
    salted = rows.withColumn("_salt", xxhash64(*salt_cols).bitwiseAND(mask))
    totals = salted.groupBy(*keys).agg(
        *partial_aggregates(measures), collect_set("_salt").alias("_salt")
    )
    replicated = finish(totals, measures).withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).select(*rows.columns, *measures)
