"""Credential detection and redaction using only built-in DataFrame functions.

A broad regex extracts candidates, and a random forest filters out the false positives. To adapt the
model to a corpus, label some rows from :func:`find_candidates` and pass them to
:meth:`SecretScanner.train`. Scanning is a single column expression, so it needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sessionflow.llm.columns import document_key, let, with_struct_fields
from sessionflow.llm.forest import Forest
from sessionflow.llm.secret_features import CANDIDATE, features, detect_secret_kind

CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SecretScanner:
    """Flags a candidate as a secret when the fraction of tree votes is at least ``threshold``."""

    forest: Forest
    threshold: float = 0.5
    replacement: str = "<REDACTED>"

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        *,
        trees: int = 40,
        depth: int = 10,
        max_findings: int = 100_000,
    ) -> "SecretScanner":
        """Fit a model to predict ``is_secret`` from ``value``, ``before``, ``after`` and ``path``.

        Unlabelled findings are ignored, and at most ``max_findings`` labelled ones are used.
        """
        feature_vector = features(
            *map(col, ("value", "before", "after", "path"))
        ).alias("features")
        training_df = findings.select(feature_vector, col("is_secret").alias("label"))
        return cls(
            Forest.fit(training_df, trees=trees, depth=depth, max_examples=max_findings)
        )

    def probability(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the predicted probability that a candidate is a secret."""
        return self.forest.probability(features(value, before, after, path))

    def scan(self, text: Column, path: Column) -> Column:
        """Return a struct of the redacted ``text``, ``n_candidates`` and an array of ``secrets``.

        Each secret includes its ``kind``, ``length`` and ``probability``, but never its value. Null
        text stays null and has no candidates. A null path is treated as empty.
        """

        def score_segment(segment: Column) -> Column:
            score = self.probability(
                segment["value"], segment["before"], segment["after"], path
            )
            return segment.withField(
                "probability", when(segment["value"].isNotNull(), score)
            )

        def is_secret(segment: Column) -> Column:
            return segment["probability"] >= self.threshold

        def redact_segment(segment: Column) -> Column:
            value = when(is_secret(segment), self.replacement).otherwise(
                segment["value"]
            )
            return concat_ws("", segment["gap"], value)

        def summarize_secret(segment: Column) -> Column:
            kind = detect_secret_kind(segment["value"])
            length = F.length(segment["value"])
            score = segment["probability"].alias("probability")
            return struct(kind.alias("kind"), length.alias("length"), score)

        def build_result(segments: Column) -> Column:
            return struct(
                when(
                    text.isNotNull(),
                    array_join(transform(segments, redact_segment), ""),
                ).alias("text"),
                (size(segments) - 1).alias("n_candidates"),
                transform(F.filter(segments, is_secret), summarize_secret).alias(
                    "secrets"
                ),
            )

        return let(transform(_split_on_candidates(text), score_segment), build_result)

    def redact(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return every row of ``docs`` with the fields from :meth:`scan` as top-level columns."""
        return with_struct_fields(docs, self.scan(col("text"), col(path)))


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate secret for triage. Duplicate input rows are counted once.

    The columns are ``doc_id``, ``path``, ``value``, its zero-based character offset ``start``, and
    the ``before`` and ``after`` context, which never extends into an adjacent candidate.
    """
    segments_df = docs.select(
        document_key("text", path).alias("key"),
        col(path).alias("path"),
        posexplode(_split_on_candidates(col("text"))).alias("number", "part"),
    )
    gap_length = F.length("part.gap").alias("gap")
    flattened_df = segments_df.select(
        "key", "path", "number", gap_length, "part.before", "part.value", "part.after"
    )
    doc_window = Window.partitionBy("key").orderBy("number")
    start = F.sum(col("gap") + F.length("value")).over(doc_window) - F.length("value")
    candidates_df = flattened_df.filter(col("value").isNotNull()).distinct()
    return candidates_df.select(
        "key.doc_id", "path", start.alias("start"), "before", "value", "after"
    )


def _split_on_candidates(text: Column) -> Column:
    """Split text into segments, each with a ``gap`` of unmatched text and a candidate ``value``.

    The last segment holds the trailing text and has a null ``value``.
    """
    text = coalesce(text, lit(""))

    def build_segment(gap_pair: Column, value: Column) -> Column:
        return struct(
            gap_pair["gap"].alias("gap"),
            value.alias("value"),
            right(gap_pair["gap"], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(gap_pair["next"], lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    def pair_with_next(gaps: Column) -> Column:
        return zip_with(
            gaps,
            F.slice(gaps, 2, size(gaps)),
            lambda gap, next_gap: struct(gap.alias("gap"), next_gap.alias("next")),
        )

    def build_segments(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, CANDIDATE)).otherwise(array(text))
        return zip_with(let(gaps, pair_with_next), values, build_segment)

    return let(regexp_extract_all(text, lit(CANDIDATE), 0), build_segments)
