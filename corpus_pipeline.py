"""From raw documents to packed training sequences.

    spark-submit --py-files sessionflow.zip corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. See each stage's operator for edge-case handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from sessionflow.llm.language import LanguageIdentifier
from sessionflow.llm.language_model import LanguageModel
from sessionflow.llm.memory import limit_arrow_batch_size
from sessionflow.llm.packing import pack
from sessionflow.llm.queries import END_OF_DOCUMENT, read_table, load_word_codec
from sessionflow.llm.repeats import deduplicate_passages
from sessionflow.llm.secret_examples import generate_synthetic_findings
from sessionflow.llm.secret_scan import SecretScanner
from sessionflow.llm.simhash import drop_near_duplicates
from sessionflow.sources.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that confidently match a language in the labelled data in ``sf_dir``.

    Texts that are null, empty or contain no letters are dropped.
    """
    limit_arrow_batch_size(spark)
    model = LanguageModel.train(read_table(spark, sf_dir, "documents"))
    return LanguageIdentifier(model).keep_accepted(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document in each group of exact or near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that occur in an earlier document; drop documents left empty."""
    limit_arrow_batch_size(spark)
    return _recompute_n_chars(deduplicate_passages(docs, min_bytes=50))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, preserving all rows and null texts."""
    scan_result = SecretScanner.train(generate_synthetic_findings(spark)).scan(
        col("text"), col("source")
    )
    return _recompute_n_chars(docs.withColumn("text", scan_result["text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids.

    Null text is treated as empty.
    """
    limit_arrow_batch_size(spark)
    token_ids = load_word_codec(spark).encode(col("text")).alias("ids")
    segments_df = pack(
        docs.select("doc_id", token_ids), window=4096, end_id=END_OF_DOCUMENT
    )
    return segments_df.withColumn("length", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    """Run the pipeline and write the packed segments as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
