"""Pseudonymization preserves formats and referential integrity, and needs the key to reverse.

All PII in this module is synthetic test data.
"""

import ipaddress
import re
from datetime import date, datetime

import pytest

from sessionflow.llm import queries
from sessionflow.llm.feistel import Feistel
from sessionflow.llm.personal_formats import luhn_remainder
from sessionflow.llm.pseudonyms import pseudonymize
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    stored,
    with_clashing_columns,
)

KEY = b"made up for the tests"
VALUES = {
    "Zoé.99@mail7.example.com": "email",
    "用户@例子.测试": "international_email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "378282246310005": "card",
    "4111111111111112": "mistyped_card",
    "078-05-1120": "social_security",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.146": "ip_address",
    "1984-02-29": "date",
    "1984/02/29": "date",
    "29.02.1984": "date",
    "February 29, 1984": "date",
}
PII_NEAR_MISSES = (
    "1983-02-29 256.1.1.1 1.2.3.4.5 000-12-3456 DE00370400440532013000 4111111111112 "
    "x4111111111111111 3.4111111111111111 @home version 2.0 on 1700-01-01"
)


@pytest.fixture(scope="module")
def pseudonym(spark) -> dict[str, str]:
    rows = [(n, f"é: {value}, {value}!!") for n, value in enumerate(VALUES)]
    pseudonym_by_value = {}
    for row in collect_records(pseudonymize(documents(spark, rows), KEY)):
        value, (first, second) = list(VALUES)[row["doc_id"]], row["findings"]
        assert (first["kind"], first["start"]) == (VALUES[value], 3)
        assert row["text"][second["start"] :] == first["pseudonym"] + "!!"
        pseudonym_by_value[value] = first["pseudonym"]
    return pseudonym_by_value


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 1_000])
def test_cipher_is_an_invertible_permutation(size):
    permuted = [Feistel(KEY).permute(n, size, "t") for n in range(size)]
    assert [
        Feistel(KEY, inverse=True).permute(n, size, "t") for n in permuted
    ] == sorted(permuted)
    assert sorted(permuted) == list(range(size))


def test_permutation_depends_on_key_and_tweak():
    key_tweak_pairs = [(KEY, "a"), (KEY, "b"), (b"another", "a")]
    assert (
        len({Feistel(key).permute(7, 10**12, tweak) for key, tweak in key_tweak_pairs})
        == 3
    )


def test_pseudonyms_differ_and_preserve_format_and_validity(pseudonym):
    def to_format_mask(text: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))

    assert all(value != replacement for value, replacement in pseudonym.items())
    for value in (
        value for value in VALUES if value.isascii() and "February" not in value
    ):
        assert to_format_mask(pseudonym[value]) == to_format_mask(value)
    assert luhn_remainder(pseudonym["4111111111111111"]) == 0
    assert luhn_remainder(pseudonym["4111111111111112"]) != 0
    assert ipaddress.ip_address(pseudonym["192.0.2.146"])


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert (
        pseudonym["4111 1111 1111 1111"].replace(" ", "")
        == pseudonym["4111111111111111"]
    )
    assert pseudonym["+1 (202) 555-0143"][-8:] == pseudonym["202-555-0143"][-8:]
    day = date.fromisoformat(pseudonym["1984-02-29"])
    assert datetime.strptime(pseudonym["29.02.1984"], "%d.%m.%Y").date() == day
    assert datetime.strptime(pseudonym["February 29, 1984"], "%B %d, %Y").date() == day


@pytest.mark.parametrize(
    "layout, values",
    [
        ("请拨打{}或写信给{}。谢谢", ["202-555-0143", "Zoé.99@mail7.example.com"]),
        (
            "あ" * 100 + "{}まで、カード{}です",
            ["Zoé.99@mail7.example.com", "4111111111111111"],
        ),
        ("born {}T08:15:00Z", ["1984-02-29"]),
    ],
    ids=["chinese", "japanese", "timestamp"],
)
def test_replaces_values_without_surrounding_whitespace(
    spark, pseudonym, layout, values
):
    pseudonymized_df = pseudonymize(
        documents(spark, [(1, layout.format(*values))]), KEY
    )
    assert pseudonymized_df.first().text == layout.format(*map(pseudonym.get, values))
    assert pseudonymize(
        pseudonymized_df, KEY, inverse=True
    ).first().text == layout.format(*values)


def test_round_trip_restores_original_text(spark):
    rows = [(1, "; ".join(VALUES) * 200), (None, "\n".join(VALUES))]
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY)
    assert_same_rows(
        pseudonymize(pseudonymized_df, KEY, inverse=True).drop("findings"), rows
    )


def test_edge_cases_and_invalid_values_are_unchanged(spark):
    rows = [
        *make_edge_case_rows(),
        (20, PII_NEAR_MISSES),
        (21, "1" * 100_000),
        (22, "a." * 50_000 + "@"),
    ]
    result_df = pseudonymize(with_clashing_columns(documents(spark, rows)), KEY)
    assert_same_rows(result_df, [(*row, *CLASHING_COLUMNS, []) for row in rows])
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_replaces_only_selected_pii_kinds(spark):
    docs = documents(spark, [(1, "4111111111111112 on 1984-02-29")])
    [row] = pseudonymize(docs, KEY, kinds=["card", "date"]).collect()
    assert row.text.startswith("4111111111111112 on ") and "1984-02-29" not in row.text


def test_pseudonymized_documents_query_replaces_only_pii(spark, data):
    pii_pattern = re.compile(
        r"\w+\.\d+@[\w.]+\w|\d{16}|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    )
    texts = dict(stored(data["medium"], "documents", "doc_id", "text"))
    rows = collect_records(queries.pseudonymized_documents(spark, data["medium"]))
    assert len(rows) == len(texts) and any(row["n_findings"] for row in rows)
    for row in rows:
        values = pii_pattern.findall(original := texts[row["doc_id"]])
        assert row["n_findings"] == len(values)
        assert not any(value in row["text"] for value in values)
        assert pii_pattern.split(row["text"]) == pii_pattern.split(original)
