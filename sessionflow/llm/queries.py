"""Predefined queries over the Parquet tables ``documents``, ``pages`` and ``embeddings``."""

import hashlib
import logging
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from sessionflow.llm.arrays import lengths_to_offsets, flat, list_lengths
from sessionflow.llm.bpe import BytePairCodec
from sessionflow.llm.columns import apply_arrow_udf
from sessionflow.llm.curve_search import CurveSearch
from sessionflow.llm.exact_search import exact_top_k, quantize
from sessionflow.llm.language import LanguageIdentifier
from sessionflow.llm.language_model import LanguageModel
from sessionflow.llm.licenses import LicenseScanner
from sessionflow.llm.memory import limit_arrow_batch_size
from sessionflow.llm.packing import pack
from sessionflow.llm.pages import pages_to_documents
from sessionflow.llm.pseudonyms import pseudonymize
from sessionflow.llm.repeats import remove_duplicate_spans
from sessionflow.llm.secret_examples import generate_synthetic_findings
from sessionflow.llm.secret_scan import SecretScanner
from sessionflow.llm.simhash import near_duplicate_groups

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Spark redacts config values from logs and listings when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.sessionflow.pseudonym.secret"
TRIAL_PSEUDONYM_KEY = "a public key, for trials only"

_LOG = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the ``TOKENIZER`` codec from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.load(spark, os.path.join(directory, TOKENIZER))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes."""
    return LicenseScanner().report(_read_texts(spark, data_dir))


BASE_PHRASE_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(range(len(words)), lambda n: {start: n, label: CASE
            WHEN words[n + 1] = 'cc' AND words[n + 2] = 'by' THEN 'cc-by'
            WHEN words[n + 1] = 'general' AND words[n + 2] = 'public'
                AND words[n + 3] = 'license' THEN 'gpl'
            WHEN words[n + 1] = 'all' AND words[n + 2] = 'rights'
                AND words[n + 3] = 'reserved' THEN 'reserved' END}),
        lambda place: place.label IS NOT NULL) AS places
    FROM split
)
SELECT doc_id, n_words, len(places) AS n_base,
       places[1].start AS first_word, places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ','), '')
           AS base_labels
FROM labelled
"""


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (by ``doc_id``) and web page (by ``page_id``).

    For pages, the declared language comes from the HTML and the host from the URL. For documents,
    they come from ``lang`` and ``source``. The documents are also used to train the text model.
    """
    docs = read_table(spark, data_dir, "documents")
    identifier = LanguageIdentifier(LanguageModel.train(docs))
    pages = identifier.identify(
        pages_to_documents(read_table(spark, data_dir, "pages"))
    )
    pages = pages.withColumnRenamed("doc_id", "page_id")
    return identifier.identify(docs).unionByName(pages, allowMissingColumns=True)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    limit_arrow_batch_size(spark)
    ids = load_word_codec(spark).encode(col("text")).alias("ids")
    pieces = pack(
        _read_texts(spark, data_dir).select("doc_id", ids), end_id=END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("length"),
        apply_arrow_udf(_crc32, col("ids"), "long").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate span statistics and a digest of its deduplicated text.

    A duplicate span repeats at least 50 bytes of an earlier document.
    """
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_duplicate_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    limit_arrow_batch_size(spark)
    docs = _read_texts(spark, data_dir)
    codec = load_word_codec(spark).with_lexicon(docs)
    return docs.select("doc_id", codec.encode(col("text")).alias("ids")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        apply_arrow_udf(_sha256, col("ids"), "string").alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the credentials in each document and report which kinds were found."""
    docs = read_table(spark, data_dir, "documents")
    redacted = SecretScanner.train(generate_synthetic_findings(spark)).redact(docs)
    n_secrets = size("secrets").alias("n_secrets")
    return redacted.select(
        "doc_id", "text", "n_candidates", n_secrets, _join_distinct_kinds("secrets")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vectors by quantized inner product for every 50th ID."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH levels AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.levels, c.levels)::BIGINT AS score
    FROM levels q JOIN levels c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key set in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY)
    if key == TRIAL_PSEUDONYM_KEY:
        _LOG.warning("anyone can undo these pseudonyms; set %s", PSEUDONYM_KEY_SETTING)
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), key.encode())
    n_findings = size("findings").alias("n_findings")
    return pseudonymized.select(
        "doc_id", "text", n_findings, _join_distinct_kinds("findings")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th ID."""
    vectors = read_table(spark, data_dir, "embeddings")
    return CurveSearch(k=20).nearest(vectors.filter(col("vec_id") % 20 == 0), vectors)


def _join_distinct_kinds(findings_col: str) -> Column:
    return array_join(sort_array(array_distinct(f"{findings_col}.kind")), ",").alias(
        "kinds"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _little_endian(ids: pa.Array) -> Iterator[np.ndarray]:
    return iter(
        np.split(flat(ids).astype("<u4"), lengths_to_offsets(list_lengths(ids))[1:-1])
    )


def _crc32(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(row) for row in _little_endian(ids)], pa.int64())


def _sha256(ids: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(row).hexdigest() for row in _little_endian(ids)], pa.string()
    )
