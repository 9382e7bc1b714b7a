"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    when,
)

from sessionflow.llm.arrays import byte_view, to_list_array
from sessionflow.llm.columns import slices, apply_arrow_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 128

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_FIBONACCI_FACTOR = 2654435761
_BACKGROUND_SHARE = 0.05

# Each byte appears in three trigrams, so its evidence would otherwise be counted three times.
_OVERLAP = 3

# Lowercase ASCII letters and map all other ASCII characters to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag like "pt-BR"; null if missing or "und"."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]{2,8})(?![a-z])", 1)
    return when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model whose last language, ``UNDETERMINED``, has a uniform distribution."""

    languages: tuple[str, ...]
    weights: Broadcast[np.ndarray]

    @classmethod
    def train(cls, docs: DataFrame, label_col: str = "lang") -> "LanguageModel":
        """Train on trigram counts from the full text of all documents labelled in ``label_col``."""
        code = language_code(col(label_col)).alias("code")
        labelled = docs.select(
            code, _pad_with_spaces(col("text")).alias("text")
        ).dropna()
        codes = labelled.select("code").distinct().limit(MAX_LANGUAGES + 1).collect()
        if len(codes) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")
        languages = sorted(row.code for row in codes)

        language_index = (
            array_position(lit([*languages, UNDETERMINED]), col("code")) - 1
        )
        indexed = labelled.select(language_index.alias("language"), "text")
        partial_counts = indexed.mapInArrow(_count_trigrams, "cell long, count long")
        flat_indices, totals = (
            partial_counts.groupBy("cell").sum("count").toArrow().columns
        )
        counts = np.zeros((len(languages), _BUCKETS))
        counts.flat[flat_indices.to_numpy()] = totals.to_numpy()

        counts[:, 0] = 0
        likelihood_ratios = (
            _BUCKETS * counts / counts.sum(axis=1, keepdims=True).clip(min=1)
        )
        weights = (
            np.log((1 - _BACKGROUND_SHARE) * likelihood_ratios + _BACKGROUND_SHARE)
            / _OVERLAP
        )
        weights[:, 0] = 0
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            weights.astype(np.float32)
        )
        return cls((*languages, UNDETERMINED), broadcast_weights)

    def log_likelihoods(self, text: Column) -> Column:
        """Return the log-likelihood for each language, relative to ``UNDETERMINED``.

        All values are 0 for a text without letters.
        """
        return apply_arrow_udf(self._score, _pad_with_spaces(text), "array<double>")

    def _score(self, texts: pa.Array) -> pa.Array:
        offsets, buckets = _trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        for language, weights in enumerate(self.weights.value):
            scores[:, language] = np.add.reduceat(weights.take(buckets), offsets[:-1])
        return to_list_array(
            np.arange(len(texts) + 1) * len(self.languages), scores.ravel()
        )


def _pad_with_spaces(text: Column) -> Column:
    return concat_ws("", lit(" "), text, lit(" "))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of padded texts and the hash bucket of the trigram centred on each byte.

    Trigrams centred on a space map to bucket 0.
    """
    offsets, data = byte_view(texts)
    normalized = np.frombuffer(
        b" %b  " % data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    trigrams = np.ndarray(len(data), "<u4", normalized, strides=1) & 0xFFFFFF
    buckets = trigrams * _FIBONACCI_FACTOR >> 32 - _BUCKET_BITS
    return offsets, (buckets * (normalized[1:-2] != ord(" "))).astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                bucket_counts = np.bincount(_trigrams(texts)[1], minlength=_BUCKETS)
                counts[language] = counts.get(language, 0) + bucket_counts
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            [language * _BUCKETS + nonzero_buckets, bucket_counts[nonzero_buckets]],
            names=["cell", "count"],
        )
