"""Text and metadata extraction from raw web pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
)

_MARKUP = (
    r"(?is)<(?:(script|style|nav|aside|footer)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
    r"|&#?\w{1,32};"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*+=\s*+["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?([\w-]+)""",
)
_HOST = r"^\s*+(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*)"


def pages_to_documents(pages: DataFrame) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to documents.

    ``text`` is the page with markup, scripts and navigation stripped. ``lang`` is the language
    declared in the HTML, and ``source`` is the URL host. Missing values are null.
    """
    langs = (
        nullif(regexp_extract("html", pattern, 1), lit("")) for pattern in _DECLARATIONS
    )
    return pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace("html", _MARKUP, " ").alias("text"),
        coalesce(*langs).alias("lang"),
        nullif(regexp_extract("url", _HOST, 1), lit("")).alias("source"),
    )
