"""Language identification relies on the text, and on source metadata when the text is ambiguous."""

import pytest
from pyspark.sql.functions import count, lit, trim

from sessionflow.llm import queries
from sessionflow.llm.language import LanguageIdentifier
from sessionflow.llm.language_model import LanguageModel
from sessionflow.llm.pages import pages_to_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import CLASHING_COLUMNS, generate_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string"

# Two symmetric synthetic languages, and a word that is equally common in both.
SYLLABLES = {"de": "ka ko ku pa po", "fr": "mi me my li le"}
AMBIGUOUS = "zzz"


def generate_language_text(language: str, seed: int = 0, num_words: int = 60) -> str:
    return f"{generate_text(seed, num_words, SYLLABLES[language])} {AMBIGUOUS}"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (n, generate_language_text(code, n), code, None)
        for code in SYLLABLES
        for n in range(9)
    ]
    return LanguageIdentifier(
        LanguageModel.train(table(spark, rows + [(0, "x", None, None)]))
    )


def test_identify_uses_text_declared_language_and_source(spark, identifier):
    sites = {
        "de.one.com": "de",
        "fr.one.com": "fr",
        "www.two.com": "de",
        "www.three.com": "fr",
    }
    site_rows = [
        (None, generate_language_text(lang, n), lang, host)
        for host, lang in sites.items()
        for n in range(30)
    ]
    cases = [
        (AMBIGUOUS, "fr-CA", None, "fr"),
        (AMBIGUOUS, "DE", None, "de"),
        (AMBIGUOUS, None, "new.fr", "fr"),
        (AMBIGUOUS, None, "new.at", "de"),
        (AMBIGUOUS, None, "fr.one.com", "fr"),
        (AMBIGUOUS, None, "de.one.com", "de"),
        (AMBIGUOUS, None, "new.three.com", "fr"),
        (AMBIGUOUS, None, "new.two.com", "de"),
        (generate_language_text("fr"), "de", "de.one.com", "fr"),
        (generate_language_text("de"), "fr", "fr.one.com", "de"),
        ("Это совсем другой язык, которого модель не знает", "de", "de.one.com", "und"),
    ]
    docs = table(spark, site_rows + [(n, *case[:3]) for n, case in enumerate(cases)])
    result_df = identifier.identify(docs).filter(
        "doc_id IS NOT NULL AND confidence > 0.6"
    )
    assert_same_rows(
        result_df.select("doc_id", "language"), enumerate(case[3] for case in cases)
    )


def test_keep_accepted_drops_only_rejected_rows(spark, identifier):
    valid_rows = [(1, generate_language_text("de"), None, None)] * 2 + [
        (None, generate_language_text("fr", 1, 50_000), "?", "")
    ]
    invalid_rows = [
        (1, None, "de", "a"),
        (2, "", "de", None),
        (None, "12 34 !", None, "." * 999),
    ]
    accepted_df = identifier.keep_accepted(
        with_clashing_columns(table(spark, valid_rows + invalid_rows))
    )
    assert_same_rows(accepted_df, [(*row, *CLASHING_COLUMNS) for row in valid_rows])
    assert_same_rows(
        identifier.keep_accepted(table(spark, valid_rows), ["de"]), valid_rows[:2]
    )


@pytest.mark.parametrize("rows", [[], [(1, "ka", None, None)]])
def test_nothing_is_accepted_without_labelled_documents(spark, rows):
    docs = table(spark, rows)
    result_df = LanguageIdentifier(LanguageModel.train(docs)).identify(docs)
    assert collect_rows(result_df) == [(1, "und", 0.0, "und", False)] * len(rows)


def test_pages_to_documents_extracts_text_language_and_host(spark):
    html = '<HTML id=x LANG="fr-CA"><script>a="</p>"</script><nav>b</nav><!-- c --><p>un&amp;deux'
    meta = '<meta content="de" http-equiv="Content-Language">eins<style>'
    rows = [
        (1, "https://me@m.Example.fr:80/a", html),
        (2, "no address", meta),
        (None, None, None),
    ]
    docs = pages_to_documents(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    assert_same_rows(
        docs.withColumn("text", trim("text")),
        [(1, "un deux", "fr-CA", "m.Example.fr"), (2, "eins", "de", None), (None,) * 4],
    )


def test_held_out_accuracy_without_declared_language(spark, data):
    docs = queries.read_table(spark, data["medium"], "documents")
    held_out_df = docs.filter("doc_id >= 500")
    identifier = LanguageIdentifier(LanguageModel.train(docs.filter("doc_id < 500")))
    predictions_df = identifier.identify(
        held_out_df.withColumn("lang", lit(None).cast("string"))
    )
    assert (
        predictions_df.join(held_out_df, "doc_id").filter("language = lang").count()
        >= 495
    )


def test_identified_languages_query_accepts_all_documents_and_pages(spark, data):
    accepted_df = queries.identified_languages(spark, data["small"]).filter("accepted")
    tables = (
        queries.read_table(spark, data["small"], name)
        for name in ("documents", "pages")
    )
    row_counts = [df.count() for df in tables]
    assert (
        list(accepted_df.agg(count("doc_id"), count("page_id")).first()) == row_counts
    )
