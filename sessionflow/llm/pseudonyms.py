"""Keyed, format-preserving pseudonymization of PII.

A pseudonym depends only on the key and the value. Equal values therefore stay linked across
documents and runs, distinct values stay distinct, and no lookup table is shuffled or stored.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from sessionflow.llm.columns import unique_column_name, apply_arrow_udf
from sessionflow.llm.feistel import Feistel
from sessionflow.llm.personal_formats import FORMATS, UNSPACED_SCRIPTS

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, pseudonym: string>>"

# A match must not be part of a longer word or dotted number, but an ISO time may follow it.
_WORD_CHAR = rf"[^\W_{UNSPACED_SCRIPTS}]"
_STANDALONE_TEMPLATE = (
    rf"(?<!{_WORD_CHAR})(?<![0-9]\.)(?:{{}})(?:(?!{_WORD_CHAR}|\.[0-9])|(?=T\d\d:))"
)


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    *,
    kinds: Iterable[str] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize valid values of the given ``kinds`` in ``text`` and list them in ``findings``.

    Each finding has a ``kind``, a ``pseudonym`` and a ``start`` (zero-based character offset in the
    output text). Use ``inverse`` with the same key to restore the original values. Returns one row
    per input row, regardless of ``doc_id``. Null text stays null and has no findings.
    """
    rewriter = _Rewriter(Feistel(key, inverse=inverse), kinds)
    temp_col = unique_column_name(docs, "rewritten")
    # Every format contains a digit or "@", so text with neither does not need to leave the JVM.
    candidate_text = when(col("text").rlike("[0-9@]"), col("text"))
    rewritten = apply_arrow_udf(
        rewriter, candidate_text, f"struct<text: string, findings: {_FINDINGS_SCHEMA}>"
    )
    updates = {
        "text": coalesce(f"{temp_col}.text", "text"),
        "findings": col(f"{temp_col}.findings"),
    }
    return docs.withColumn(temp_col, rewritten).withColumns(updates).drop(temp_col)


class _Rewriter:
    def __init__(self, cipher: Feistel, kinds: Iterable[str]) -> None:
        patterns = {kind: FORMATS[kind].pattern for kind in kinds}
        self._cipher = cipher
        self._any = re.compile(
            _STANDALONE_TEMPLATE.format("|".join(patterns.values()) or "(?!)")
        )
        self._each = {
            kind: re.compile(_STANDALONE_TEMPLATE.format(pattern))
            for kind, pattern in patterns.items()
        }

    def __call__(self, texts: pa.Array) -> pa.Array:
        finding_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "pseudonym": pa.string()}
        )
        result_type = pa.struct(
            {"text": pa.string(), "findings": pa.list_(finding_type)}
        )
        return pa.array(
            [self._rewrite(text or "") for text in texts.to_pylist()], result_type
        )

    def _rewrite(self, text: str) -> tuple[str | None, list[tuple]]:
        """Return the rewritten text (None if unchanged) and the findings."""
        segments = []
        findings = []
        copy_pos = 0
        search_pos = 0
        shift = 0
        while match := self._any.search(text, search_pos):
            start = match.start()
            search_pos = start + 1
            if replacement := self._swap_at(text, start):
                kind, search_pos, pseudonym = replacement
                segments += [text[copy_pos:start], pseudonym]
                findings.append((kind, start + shift, pseudonym))
                copy_pos = search_pos
                shift = shift + len(pseudonym) - (search_pos - start)
        return "".join([*segments, text[copy_pos:]]) if findings else None, findings

    def _swap_at(self, text: str, start: int) -> tuple[str, int, str] | None:
        """Return ``(kind, end, pseudonym)`` for the first valid match at ``start``, or None."""
        for kind, pattern in self._each.items():
            match = pattern.match(text, start)
            if match and (pseudonym := FORMATS[kind].swap(self._cipher, match[0])):
                return kind, match.end(), pseudonym
        return None
