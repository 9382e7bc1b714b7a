"""Test that packed sequences reflect every pipeline stage and preserve clean documents."""

import hashlib
from collections import defaultdict

import corpus_pipeline
from sessionflow.sources.storage import materialize
from tests.compare import collect_records
from tests.llm.corpus import make_edge_case_rows, generate_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus_df(spark, rows):
    full_rows = [(doc_id, text, "eo", None, len(text or "")) for doc_id, text in rows]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(2)


def test_deduplicates_redacts_and_filters_documents(spark, tmp_path, tokenizer):
    clean_docs = {n: generate_text(n, 3_000) for n in range(4)}
    passage = generate_text(50, 60)
    # Fake credential, used only in this test.
    secret = hashlib.sha1(b"made up").hexdigest()
    dirty_docs = {
        10: clean_docs[0],
        11: clean_docs[1] + " ka",
        12: f"{generate_text(12, 40)}: {passage}.",
        13: f"{generate_text(13, 40)};{passage}!",
        14: f'{generate_text(14, 40)} token = "{secret}"',
        15: "404 ... 1234",
    }
    make_corpus_df(spark, (clean_docs | dirty_docs).items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    ids_by_doc = defaultdict(list)
    for segment in collect_records(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")
    ):
        ids_by_doc[segment["doc_id"]] += segment["ids"]
    redacted = dirty_docs[14].replace(secret, "<REDACTED>")
    retained_docs = {12: dirty_docs[12], 13: f"{generate_text(13, 40)};!", 14: redacted}
    assert ids_by_doc == {
        n: [*tokenizer.encode(text).ids, 2]
        for n, text in (clean_docs | retained_docs).items()
    }


def test_stages_preserve_columns_for_edge_case_rows(spark, tmp_path):
    docs = with_clashing_columns(make_corpus_df(spark, make_edge_case_rows()))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        rows = collect_records(result)
        assert rows and all(row["kept"] == "kept" for row in rows)
        assert all(row["n_chars"] == len(row["text"]) for row in rows if row["text"])
    segments = packing_stage(spark, docs, str(tmp_path))
    assert segments.filter("start = 0").count() == len(make_edge_case_rows())


def test_empty_corpus(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
