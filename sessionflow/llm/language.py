"""Language identification that combines a document's text with its source metadata.

The posterior of a language is proportional to the product of three factors:

* the likelihood of the text, from a :class:`LanguageModel`;
* the likelihood of the declared language, from how declarations and texts agree in this corpus;
* the host prior, smoothed towards the domain, top-level domain (TLD) and corpus priors.

The last two are estimated by summing the text-only posteriors of all documents. As a result, the
text dominates for long documents, while the declared language and host dominate for short ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    exists,
    exp,
    inline,
    lit,
    log,
    lower,
    regexp_extract,
    right,
    struct,
    transform,
    when,
    zip_with,
)

from sessionflow.llm.columns import typed_literal, document_key, let, unique_column_name
from sessionflow.llm.language_model import UNDETERMINED, LanguageModel, language_code
from sessionflow.operators.measures import Measure
from sessionflow.operators.salting import salted_join, with_group_totals
from sessionflow.sources.storage import materialize

# Country-code TLDs under which most pages are written in one language.
TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_MAX_HOST_LENGTH = 253
_DOMAIN = r"(?:^|\.)([^.]*\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=..$))?[^.]*)$"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Identifies document languages from the text and the ``declared`` and ``host`` columns.

    ``smoothing`` is the pseudo-count, in documents, given to the parent level's prior. Null text is
    treated as empty, a null declared language contributes no evidence, and documents without a host
    are grouped as a single host.
    """

    model: LanguageModel
    declared: str = "lang"
    host: str = "source"
    smoothing: float = 10.0
    min_confidence: float = 0.5

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return one prediction per row of ``docs``, even if ``doc_id`` is null or duplicated.

        ``language`` is the most likely language and ``confidence`` its posterior, while
        ``text_language`` is the text-only prediction. Both languages are "und" for a text that has
        no letters or matches no known language. A document is ``accepted`` if its language is known
        and its confidence is at least ``min_confidence``.
        """
        return self._verdicts(docs).select("key.doc_id", "*").drop("key")

    def keep_accepted(
        self, docs: DataFrame, languages: Sequence[str] | None = None
    ) -> DataFrame:
        """Filter ``docs`` to accepted rows, restricted to ``languages`` if given."""
        key_col = unique_column_name(docs, "key")
        should_keep = col("accepted") & col("language").isin(
            *(languages or self.model.languages)
        )
        # Materialize the rejected keys so Spark can broadcast them if small, avoiding a text shuffle.
        rejected_keys = materialize(
            self._verdicts(docs).filter(~should_keep).select(col("key").alias(key_col))
        )
        return (
            docs.withColumn(key_col, self._key())
            .join(rejected_keys, key_col, "left_anti")
            .drop(key_col)
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        scored = materialize(self._scored(docs)).withColumn(
            "own", _softmax(col("likelihoods"))
        )
        corpus_prior, declared_likelihoods = self._corpus_statistics(scored)
        joined = salted_join(scored, self._sites(scored), ["host"], "documents")

        prior = coalesce(
            self._suffix_hints(corpus_prior)[col("suffix")], lit(corpus_prior.tolist())
        )
        for level in ("in_suffix", "in_domain", "in_host"):
            leave_one_out_counts = zip_with(
                level, "own", lambda total, doc_prob: F.abs(total - doc_prob)
            )
            prior = _normalize(
                zip_with(
                    leave_one_out_counts, prior, lambda n, p: n + self.smoothing * p
                )
            )
        metadata_log_probs = zip_with(
            prior, declared_likelihoods[col("declared")], lambda p, q: log(p * q)
        )
        posterior = _softmax(
            zip_with("likelihoods", metadata_log_probs, lambda a, b: a + b)
        )

        def build_prediction(probabilities: Column) -> Column:
            language = self._likeliest(probabilities)
            confidence = array_max(probabilities)
            accepted = (language != UNDETERMINED) & (confidence >= self.min_confidence)
            return struct(
                language.alias("language"),
                when(_has_letters(), F.round(confidence, 6))
                .otherwise(0.0)
                .alias("confidence"),
                self._likeliest(col("own")).alias("text_language"),
                accepted.alias("accepted"),
            )

        return joined.select(
            "key", inline(transform(array(posterior), build_prediction))
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        """Compute each document's text log-likelihoods and normalize its metadata.

        ``declared`` is a 1-based language index: 0 if missing, or the last index if unknown.
        """
        languages = list(self.model.languages)
        code = language_code(col(self.declared))
        language_index = array_position(lit(languages), code)
        language_index = when(language_index == 0, len(languages)).otherwise(
            coalesce(language_index, lit(0))
        )
        host = right(lower(coalesce(self.host, lit(""))), lit(_MAX_HOST_LENGTH))
        return docs.select(
            self._key().alias("key"),
            language_index.cast("int").alias("declared"),
            host.alias("host"),
            self.model.log_likelihoods(col("text")).alias("likelihoods"),
        )

    def _corpus_statistics(self, scored: DataFrame) -> tuple[np.ndarray, Column]:
        """Return the corpus language prior and the likelihoods P(declared | language)."""
        num_languages = len(self.model.languages)
        counts = np.zeros((num_languages + 1, num_languages))
        for declared, totals in (
            scored.groupBy("declared").agg(self._sum(col("own"))).collect()
        ):
            counts[declared] = totals
        corpus_prior = (counts.sum(axis=0) + 1) / (counts.sum() + num_languages)
        # Smooth towards a prior in which 90% of declarations are correct and the rest are random.
        smoothed = counts[1:] + self.smoothing * (
            0.9 * np.eye(num_languages) + 0.1 / num_languages
        )
        likelihoods = np.vstack(
            [np.ones(num_languages), smoothed / smoothed.sum(axis=0)]
        )
        return corpus_prior, typed_literal(likelihoods.tolist(), "array<array<double>>")

    def _sites(self, scored: DataFrame) -> DataFrame:
        """Return expected document counts per language for each host, its domain and its TLD."""
        host_stats = scored.groupBy("host").agg(
            self._sum(col("own")).alias("in_host"), count("*").alias("documents")
        )
        patterns = {"domain": _DOMAIN, "suffix": r"\.([^.]*)$"}
        host_stats = host_stats.withColumns(
            {name: regexp_extract("host", patterns[name], 1) for name in patterns}
        )
        total = Measure(self._sum(col("in_host")), self._sum)
        for level in ("domain", "suffix"):
            host_stats = with_group_totals(
                host_stats, [level], {f"in_{level}": total}, ["host"]
            )
        return host_stats

    def _suffix_hints(self, corpus_prior: np.ndarray) -> Column:
        """Map each country-code TLD to its language prior before its documents are observed."""
        tld_priors = {
            tld: ((corpus_prior + one_hot) / 2).tolist()
            for language, one_hot in zip(
                self.model.languages, np.eye(len(corpus_prior))
            )
            for tld in TLDS_BY_LANGUAGE.get(language, "").split()
        }
        return typed_literal(tld_priors, "map<string, array<double>>")

    def _likeliest(self, probabilities: Column) -> Column:
        best_index = array_position(probabilities, array_max(probabilities)).cast("int")
        language = element_at(lit(list(self.model.languages)), best_index)
        return when(_has_letters(), language).otherwise(UNDETERMINED)

    def _sum(self, vectors: Column) -> Column:
        return array(*(F.sum(vectors[i]) for i in range(len(self.model.languages))))

    def _key(self) -> Column:
        return document_key("text", self.declared, self.host)


def _has_letters() -> Column:
    return exists("likelihoods", lambda score: score != 0)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return _normalize(let(logits, exponentiate))
