"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): for any
``radius`` bits, some mask excludes all of them, so no pair within that Hamming distance is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    bitwise_not,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    struct,
)

from sessionflow.llm.arrays import to_list_array
from sessionflow.llm.columns import (
    document_key,
    unique_column_name,
    apply_arrow_udf,
    text_or_empty,
)
from sessionflow.operators.components import with_components
from sessionflow.operators.measures import min_measure
from sessionflow.operators.salting import salted_join, with_group_totals
from sessionflow.sources.storage import materialize

SEED = 42
BITS = 64
_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null ``text`` as a long.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. Text shorter than a shingle is
    treated as a single shingle, and text with no words has fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_fingerprints, shingle_words), text.cast("binary"), "long"
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, bucket_size: int = 64
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the connected component, and is null only if all of its ids are null. Null
    text is treated as empty. ``bucket_size`` limits how many fingerprints are compared per bucket
    and does not affect the result.
    """
    groups_df = _assign_groups(docs, shingle_words, radius, bucket_size)
    return groups_df.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, bucket_size: int = 64
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group, choosing the smallest ``doc_id``."""
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    groups_df = _assign_groups(docs, shingle_words, radius, bucket_size)
    canonical_df = groups_df.filter(col("key") == col("first")).select(
        col("key").alias(key_col)
    )
    # Match the materialized key type so the join needs no cast and reuses the groupBy shuffle.
    join_key = document_key("text").cast(canonical_df.schema[key_col].dataType)
    docs_by_key = docs.withColumn(key_col, join_key).groupBy(key_col)
    distinct_df = docs_by_key.agg(first(struct("*")).alias(row_col))
    return (
        distinct_df.join(canonical_df, key_col, "left_semi")
        .select(f"{row_col}.*")
        .drop(key_col)
    )


def covering_masks(free_masks: np.ndarray, radius: int) -> np.ndarray:
    """For each mask in ``free_masks``, return the bits that each covering LSH table leaves free.

    Bits are assigned the non-zero vectors of length ``radius + 1`` round-robin, and table ``v``
    fixes those whose vector has an odd dot product with ``v``. Any ``radius`` vectors are
    orthogonal to some ``v``.
    """
    vectors = np.arange(1, 2 ** (radius + 1))
    bits = free_masks[:, None] & np.int64(1) << np.arange(BITS)
    assigned_vectors = vectors[np.cumsum(bits != 0, axis=1) % len(vectors)]
    free_by_table = (
        np.bitwise_count(assigned_vectors & table) % 2 == 0 for table in vectors
    )
    return np.stack(
        [np.bitwise_or.reduce(bits * is_free, axis=1) for is_free in free_by_table],
        axis=1,
    )


def find_pairs_within_radius(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``radius``. Pairs may repeat."""
    buckets_df = reduce(
        DataFrame.union, _candidate_buckets(fingerprints_df, radius, bucket_size)
    )
    member = col("one")
    neighbours = F.filter(
        "members", lambda x: (x < member) & (bit_count(x.bitwiseXOR(member)) <= radius)
    )
    members_df = buckets_df.select("members", explode("members").alias("one"))
    return members_df.select(member, explode(neighbours).alias("other"))


def _candidate_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield buckets of 2 to ``bucket_size`` ``members`` that match on an LSH table's fixed bits.

    Oversized buckets are split again with masks over their free bits, so each pass fixes more bits.
    Once at most ``radius`` bits are free, a bucket has at most ``2 ** radius`` members.
    """
    pending_df = fingerprints_df.select(
        "fingerprint", lit(-1).cast("long").alias("free")
    )
    masks = arrow_udf(
        lambda free_masks: _mask_lists(radius, free_masks), "array<long>"
    )("free")
    fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("free"))
    while True:
        entries_df = pending_df.withColumn("free", explode(array_distinct(masks)))
        entries_df = entries_df.withColumn("fixed", fixed_bits)
        sizes_df = entries_df.groupBy("free", "fixed").count()
        collisions_df = materialize(
            salted_join(
                entries_df,
                sizes_df,
                ["free", "fixed"],
                "count",
                wanted=col("count") > 1,
            )
        )
        small_buckets = collisions_df.filter(col("count") <= bucket_size).groupBy(
            "free", "fixed"
        )
        yield small_buckets.agg(collect_set("fingerprint").alias("members"))

        pending_df = (
            collisions_df.filter(col("count") > bucket_size)
            .select("fingerprint", "free")
            .distinct()
        )
        if pending_df.isEmpty():
            return
        is_leaf = bit_count("free") <= radius
        leaf_buckets = pending_df.filter(is_leaf).groupBy(
            "free", fixed_bits.alias("fixed")
        )
        yield leaf_buckets.agg(collect_set("fingerprint").alias("members"))
        pending_df = pending_df.filter(~is_leaf)


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and its group's minimum key as ``first``."""
    hashed_df = materialize(
        docs.select(
            document_key("text").alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    # Collapse identical fingerprints into one node before searching for pairs.
    fingerprints_df = hashed_df.groupBy("fingerprint").agg(
        F.min("key").alias("key"), count("*").alias("n")
    )
    nodes_df = with_components(
        fingerprints_df,
        "fingerprint",
        find_pairs_within_radius(fingerprints_df, radius, bucket_size),
    )
    min_keys_df = with_group_totals(
        nodes_df, ["component"], {"first": min_measure("key")}, ["fingerprint"]
    )
    return salted_join(
        hashed_df, min_keys_df.select("fingerprint", "first", "n"), ["fingerprint"], "n"
    )


def _mask_lists(radius: int, free_masks: pa.Array) -> pa.Array:
    encoded = free_masks.dictionary_encode()
    masks = covering_masks(encoded.dictionary.to_numpy(), radius)
    return to_list_array(
        np.arange(len(masks) + 1) * masks.shape[1], masks.ravel()
    ).take(encoded.indices)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
