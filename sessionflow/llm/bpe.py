"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of frequent words.

Spark counts words across all documents. The most frequent are encoded once, compiled into a minimal
transducer and distributed as a file, which an executor's workers share through memory mapping.
All other words are encoded on the fly. Token ids never depend on the contents of the lexicon.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length

from sessionflow.llm.arrays import lengths_to_offsets, list_lengths, to_list_array
from sessionflow.llm.columns import slices, apply_arrow_udf, text_or_empty
from sessionflow.llm.shipping import broadcast_with_code
from sessionflow.llm.transducer import Lexicon, compile_lexicon
from sessionflow.llm.vocabulary import Vocabulary, interleave
from sessionflow.sources.storage import create_scratch_folder

# These limits ensure that a transducer state and a byte always fit in 31 bits together.
MAX_LEXICON_SIZE = 250_000
MAX_LEXICON_WORD_LENGTH = 32


@dataclass(frozen=True)
class BytePairCodec:
    """Converts text to and from token ids, exactly matching the ``tokenizers`` library."""

    vocabulary: Broadcast[Vocabulary]
    lexicon_file: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_file: str) -> "BytePairCodec":
        """Load a codec from a ``tokenizers`` JSON file, which only the driver needs to access."""
        with open(tokenizer_file, encoding="utf-8") as file:
            return cls(broadcast_with_code(spark, Vocabulary(file.read())))

    def with_lexicon(self, docs: DataFrame, size: int = 100_000) -> "BytePairCodec":
        """Return a copy with precomputed ids for the top ``size`` repeated words in ``docs``."""
        if size > MAX_LEXICON_SIZE:
            raise ValueError(f"a lexicon holds at most {MAX_LEXICON_SIZE} words")
        vocabulary = self.vocabulary.value
        spark = docs.sparkSession
        is_short = octet_length("word") <= MAX_LEXICON_WORD_LENGTH
        repeated_words_df = self.word_counts(docs).filter(is_short & (col("count") > 1))
        top_words = (
            repeated_words_df.orderBy(desc("count"), "word").limit(size).toArrow()
        )
        words = top_words["word"].combine_chunks()
        entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))

        file_name = f"lexicon-{uuid.uuid4().hex}.bin"
        file = create_scratch_folder(spark, "lexicon") / file_name
        file.write_bytes(
            compile_lexicon(entries | _special_entries(vocabulary)).tobytes()
        )
        spark.sparkContext.addFile(file.path)
        return replace(self, lexicon_file=file_name)

    def word_counts(self, docs: DataFrame) -> DataFrame:
        """Return the ``count`` of each ``word`` after pre-tokenization and normalization."""
        texts_df = docs.select(text_or_empty().alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_words, self.vocabulary), "word string, count long"
        )
        return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))

    def encode(self, text: Column) -> Column:
        """Encode all of ``text``, including special tokens, as ids. Null gives an empty array."""
        encode_batch = partial(_encode, self.vocabulary, self.lexicon_file)
        return apply_arrow_udf(encode_batch, coalesce(text, lit("")), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Convert token ids to text with :meth:`Vocabulary.decode`."""
        vocabulary = self.vocabulary
        return apply_arrow_udf(
            lambda batch: vocabulary.value.decode(batch), ids, "string"
        )

    def restore(self, ids: Column) -> Column:
        """Convert token ids to text with :meth:`Vocabulary.restore`."""
        vocabulary = self.vocabulary
        return apply_arrow_udf(
            lambda batch: vocabulary.value.restore(batch), ids, "string"
        )


def _encode(
    shared: Broadcast[Vocabulary], lexicon_file: str | None, texts: pa.Array
) -> pa.Array:
    """Encode ``texts``, processing each distinct whitespace-delimited chunk and word only once."""
    vocabulary = shared.value
    chunks_by_text = pc.ascii_split_whitespace(texts)
    chunks = chunks_by_text.flatten().dictionary_encode()
    words_by_chunk = vocabulary.split(chunks.dictionary)
    words = words_by_chunk.flatten().dictionary_encode()

    in_lexicon, ids = _open_lexicon(vocabulary, lexicon_file).lookup(words.dictionary)
    ids = interleave(
        in_lexicon, ids, vocabulary.merge(words.dictionary.filter(~in_lexicon))
    )
    ids = _concat_lists_by_group(ids.take(words.indices), words_by_chunk)
    return _concat_lists_by_group(ids.take(chunks.indices), chunks_by_text)


def _open_lexicon(vocabulary: Vocabulary, file_name: str | None) -> Lexicon:
    if file_name is None:
        return Lexicon(compile_lexicon(_special_entries(vocabulary)))
    return Lexicon(np.memmap(SparkFiles.get(file_name), np.int32, mode="r"))


def _special_entries(vocabulary: Vocabulary) -> dict[str, list[int]]:
    return {token: [token_id] for token, token_id in vocabulary.special.items()}


def _count_words(
    shared: Broadcast[Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (texts for batch in batches for texts in slices(batch["text"])):
        chunks, chunk_counts = (
            pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
        )
        words_by_chunk = shared.value.split(chunks)
        words = words_by_chunk.flatten().dictionary_encode()
        weights = np.repeat(chunk_counts.to_numpy(), list_lengths(words_by_chunk))
        counts = np.bincount(words.indices.to_numpy(), weights).astype(np.int64)
        yield pa.record_batch([words.dictionary, counts], names=["word", "count"])


def _concat_lists_by_group(lists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate consecutive ``lists``, using the list lengths of ``groups`` as group sizes."""
    return to_list_array(
        lengths_to_offsets(list_lengths(lists))[
            lengths_to_offsets(list_lengths(groups))
        ],
        lists.flatten(),
    )
