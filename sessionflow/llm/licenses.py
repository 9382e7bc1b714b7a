"""License text detection by diagonal voting, using only built-in DataFrame functions.

Each document's word k-grams are joined to the template k-grams. Every hit votes for a *diagonal*:
its position in the document minus its position in the template. A verbatim copy of a template puts
all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one. The diagonals around a peak are therefore merged into a span, which is verified by
word-level edit distance. Only the hits are shuffled, never the document text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    length,
    levenshtein,
    lit,
    lower,
    map_from_entries,
    map_keys,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from sessionflow.llm.columns import constant_table, document_key, let, text_or_empty
from sessionflow.llm.license_templates import TEMPLATES, Template
from sessionflow.operators.barriers import evaluate_once

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 500_000
_FIRST_SYMBOL = 0x10000


@dataclass(frozen=True)
class LicenseScanner:
    """Matches documents against license templates, ignoring case and ASCII punctuation.

    Base phrases and templates shorter than ``notice_words`` words must match exactly. Longer
    templates must reach ``min_similarity`` and may shift up to ``max_shift`` words from their best
    diagonal. Among fuzzy matches starting within that distance of each other, only the best is kept.
    """

    templates: Sequence[Template] = TEMPLATES
    gram_words: int = 3
    notice_words: int = 12
    max_shift: int = 8
    min_similarity: float = 0.8

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per match with its ``doc_id``, ``label``, ``similarity`` and word span.

        ``start`` and ``end`` (exclusive) are zero-based word offsets. Duplicate rows count once.
        """
        return self._matches(docs).select(
            "key.doc_id", "label", "start", "end", "similarity"
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return one summary row per input row, regardless of ``doc_id``.

        ``n_base`` is the number of base phrase matches. ``first_word`` and ``last_word`` are their
        minimum and maximum start offsets, or null if there are none. ``base_labels`` and ``labels``
        are distinct, sorted and comma-separated. ``score`` is the highest similarity, or 0 if
        nothing matches. Null text is treated as empty.
        """
        base_start = when(col("base"), col("start"))
        summary = self._matches(docs).groupBy("key")
        summary = summary.agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _join_distinct_labels(when(col("base"), col("label"))).alias("base_labels"),
            _join_distinct_labels(col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
        n_words = F.size(_words()).cast("long").alias("n_words")
        word_counts = docs.select(document_key("text").alias("key"), "doc_id", n_words)
        defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
        return word_counts.join(summary, "key", "left").drop("key").fillna(defaults)

    def _matches(self, docs: DataFrame) -> DataFrame:
        templates, grams, gram_sizes = self._tables(docs.sparkSession)
        diagonal = (col("position") - col("place")).alias("diagonal")
        hits = self._hits(docs, grams, gram_sizes).groupBy("key", "template", diagonal)
        votes = hits.agg(collect_set("place").alias("places"))
        spans = _verify_matches(
            self._peaks(votes).join(broadcast(templates), "template")
        )

        quality = when(~col("exact"), struct("similarity", "length"))
        best = F.max(quality).over(self._around("start", "key"))
        matches = spans.filter(col("similarity") >= col("needed")).distinct()
        return matches.withColumn("best", best).filter(
            col("exact") | (quality == col("best"))
        )

    def _hits(
        self, docs: DataFrame, grams: DataFrame, gram_sizes: set[int]
    ) -> DataFrame:
        """Join document k-grams to template k-grams by hash, then filter out hash collisions."""
        words = docs.select(document_key("text").alias("key"), _words().alias("words"))
        shifted = [
            F.slice("words", n + 1, F.size("words")) for n in range(self.gram_words)
        ]
        exploded_grams = posexplode_outer(arrays_zip(*shifted)).alias("position", "run")
        doc_grams = words.select("key", exploded_grams)
        word_cols = [col("run")[str(n)] for n in range(self.gram_words)]
        hashes = array(*(xxhash64(*word_cols[:size]) for size in sorted(gram_sizes)))
        gram_hash = xxhash64(*(get("gram", n) for n in range(self.gram_words)))
        hits = doc_grams.withColumn("hash", explode(hashes)).join(
            broadcast(grams.withColumn("hash", gram_hash)), "hash"
        )
        return hits.filter(F.slice(array(*word_cols), 1, F.size("gram")) == col("gram"))

    def _peaks(self, votes: DataFrame) -> DataFrame:
        """Keep diagonals with a locally maximal vote count, collecting nearby ones in ``merged``."""
        window = self._around("diagonal", "key", "template")
        return votes.withColumns(
            {
                "merged": collect_list(struct("diagonal", "places")).over(window),
                "most": F.max(F.size("places")).over(window),
            }
        ).filter(F.size("places") == col("most"))

    def _around(self, order: str, *partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return window.rangeBetween(-self.max_shift, self.max_shift)

    def _tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, set[int]]:
        """Build the template table (one symbol per word), the k-gram table and the k-gram sizes."""
        templates, grams = [], []
        for index, template in enumerate(self.templates):
            words = re.findall(WORD, template.text.lower())
            size = min(self.gram_words, len(words))
            if not words or len(grams) + len(words) > MAX_TEMPLATE_WORDS:
                raise ValueError(
                    f"templates need words, and at most {MAX_TEMPLATE_WORDS} in all"
                )
            symbols = {
                word: chr(_FIRST_SYMBOL + position)
                for position, word in enumerate(words)
            }
            exact = template.base or len(words) < self.notice_words
            templates.append(
                {
                    "template": index,
                    "label": template.label,
                    "base": template.base,
                    "exact": exact,
                    "needed": 1.0 if exact else self.min_similarity,
                    "size": size,
                    "symbols": "".join(map(symbols.get, words)),
                }
            )
            starts = range(len(words) - size + 1)
            grams += [
                {"template": index, "place": n, "gram": words[n : n + size]}
                for n in starts
            ]
        template_schema = (
            "template int, label string, base boolean, exact boolean, needed double, size int, "
            "symbols string"
        )
        return (
            constant_table(spark, templates, template_schema),
            constant_table(spark, grams, "template int, place int, gram array<string>"),
            {self.gram_words, *(template["size"] for template in templates)},
        )


def _verify_matches(peaks: DataFrame) -> DataFrame:
    """Score each span against its template. Words not covered by a hit count as mismatches."""
    peak_diagonal = array(struct("diagonal", "places"))
    diagonals = when(col("exact"), peak_diagonal).otherwise(col("merged"))
    merged = peaks.withColumns({"merged": diagonals, "length": length("symbols")})
    max_coverage = F.size(flatten("merged.places")) * col("size")
    candidates = merged.filter(max_coverage >= col("needed") * col("length"))

    def get_covered_symbols(hits: Column) -> Column:
        positions = transform(
            hits["places"], lambda pos: sequence(pos, pos + col("size") - 1)
        )
        return transform(
            array_distinct(flatten(positions)),
            lambda pos: struct(
                hits["diagonal"] + pos, substring("symbols", pos + 1, 1)
            ),
        )

    def score_span(symbol_map: Column) -> Column:
        start = array_min(map_keys(symbol_map))
        last = array_max(map_keys(symbol_map))
        span_symbols = transform(
            sequence(start, last), lambda position: symbol_map[position]
        )
        encoded = array_join(span_symbols, "", "?")
        similarity = (col("length") - levenshtein(encoded, "symbols")) / col("length")
        return struct(
            start.cast("long").alias("start"),
            (last + 1).cast("long").alias("end"),
            similarity.alias("similarity"),
        )

    symbols = map_from_entries(
        array_distinct(flatten(transform("merged", get_covered_symbols)))
    )
    spans = evaluate_once(candidates, "span", let(symbols, score_span))
    return spans.select(
        "key", "template", "label", "base", "exact", "needed", "length", "span.*"
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD), 0)


def _join_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")
