"""Test that BPE encoding and decoding match the tokenizers library for any lexicon."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sessionflow.llm import queries
from sessionflow.llm.bpe import BytePairCodec
from sessionflow.llm.transducer import Lexicon, compile_lexicon
from sessionflow.llm.vocabulary import Vocabulary
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    stored,
    with_clashing_columns,
)

WORDS = st.text("abé\0", min_size=1, max_size=5)


def make_edge_case_texts() -> list[str]:
    """Return texts with special tokens, contractions, overlapping merges and deliberately garbled Unicode."""
    rng = random.Random(5)
    chars = [chr(code) for code in range(0x2FFFF) if not 0xD800 <= code < 0xE000]
    return [
        "it's<|endoftext|>'LL <|ENDOFTEXT|> <|startoftext|><|endoftext|>é́ <|endoftext",
        "aaaa aaaaa !!!!!!!!! ababababab </w> x</w>y 12345 ²½ can't''s",
        "".join(rng.choices("abcdefgh", k=20_000)),
        " ".join(f"a{char}{char}1{char}.{char}" for char in chars[:0x250]),
        "".join(rng.choices(chars[:0x100] + [" "] * 50, k=4_000)),
        "".join(rng.choices(chars[:0x3000] + [" "] * 2_500, k=4_000)),
        " ".join("".join(rng.choices(chars, k=4)) for _ in range(2_000)),
    ]


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=3)), st.lists(WORDS))
@settings(deadline=None, database=None)
def test_lexicon_lookup_matches_entries(entries, extra_words):
    words = [*entries, *extra_words]
    is_known, ids = Lexicon(compile_lexicon(entries)).lookup(
        pa.array(words, pa.string())
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_common_suffixes():
    stems = {"w": 1, "t": 2, "b": 3}
    suffixes = {"ing": 7, "ed": 8}
    entries = {
        f"{stem}alk{suffix}": [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    num_arcs = compile_lexicon(entries)[1]
    assert num_arcs == len("wtb" "alk" "ing" "ed") + 1


@pytest.mark.parametrize("lexicon_size", [None, 50, 100_000])
def test_encode_and_decode_match_reference(spark, tokenizer, lexicon_size):
    rows = make_edge_case_rows() + list(enumerate(make_edge_case_texts()))
    docs = with_clashing_columns(documents(spark, rows))
    codec = queries.load_word_codec(spark)
    if lexicon_size:
        codec = codec.with_lexicon(docs, lexicon_size)
    encoded = docs.select("doc_id", codec.encode(col("text")).alias("ids"))
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert_same_rows(
        encoded.withColumn("decoded", codec.decode(col("ids"))),
        zip(
            [row[0] for row in rows],
            ids,
            tokenizer.decode_batch(ids, skip_special_tokens=False),
        ),
    )


@pytest.mark.parametrize(
    "parts", ["a", "ab", "acgt", "etaoinshrdlucmfwyp", "日本語のテキスト"]
)
def test_long_word_merges_match_reference(tokenizer, parts):
    rng = random.Random(6)
    words = ["".join(rng.choices(parts, k=size)) for size in (200_001, 3, 4_096, 4_097)]
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert Vocabulary(tokenizer.to_str()).merge(pa.array(words)).to_pylist() == expected


def test_restore_returns_normalized_text(spark):
    codec = queries.load_word_codec(spark)
    docs = documents(spark, [(1, "Grüße,\n  WORLD 日本語 😀<|endoftext|>"), (2, None)])
    restored = docs.select(codec.restore(codec.encode(col("text"))))
    assert_same_rows(restored, [("grüße , world 日本語 😀 <|endoftext|>",), ("",)])


def test_decode_skips_invalid_token_ids(spark):
    ids = spark.createDataFrame([([0, None, -4, 10**9, 1],), (None,)], "ids array<int>")
    assert_same_rows(
        ids.select(queries.load_word_codec(spark).decode(col("ids"))), [('! "',), ("",)]
    )


def test_word_counts_use_encoder_preprocessing(spark):
    docs = documents(spark, [(1, "The cat, the CAT."), (1, "cat"), (2, None)])
    counts = dict(collect_rows(queries.load_word_codec(spark).word_counts(docs)))
    assert counts == {"the": 2, "cat": 3, ",": 1, ".": 1}


def test_empty_table(spark):
    docs = documents(spark, [])
    codec = queries.load_word_codec(spark).with_lexicon(docs)
    assert docs.select(codec.encode(col("text"))).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        BytePairCodec.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_token_round_trip_matches_reference(spark, data, tokenizer):
    expected = []
    for doc_id, text in stored(data["medium"], "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, data["medium"]), expected)
