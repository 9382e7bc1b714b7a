"""PII patterns and their format-preserving pseudonymization functions.

Each ``swap`` function maps valid values one-to-one to valid values and returns None if validation
fails. Separators and ASCII case are ignored, so different representations of a value stay linked.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from sessionflow.llm.feistel import Feistel

# Scripts with no space between a word and a value: Thai, Lao, Chinese, Japanese and Korean.
UNSPACED_SCRIPTS = r"\u0e00-\u0eff\u2e80-\ud7ff"

_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = "|".join(_MONTHS)

# Maps each date pattern to its output format string.
_DATE_FORMS = {
    r"(?P<y>[0-9]{4})-(?P<m>[0-9]{2})-(?P<d>[0-9]{2})": "{y}-{m:02}-{d:02}",
    r"(?P<y>[0-9]{4})/(?P<m>[0-9]{2})/(?P<d>[0-9]{2})": "{y}/{m:02}/{d:02}",
    r"(?P<d>[0-9]{2})\.(?P<m>[0-9]{2})\.(?P<y>[0-9]{4})": "{d:02}.{m:02}.{y}",
    r"(?P<m>[0-9]{2})/(?P<d>[0-9]{2})/(?P<y>[0-9]{4})": "{m:02}/{d:02}/{y}",
    rf"(?P<m>{_MONTH}) (?P<d>[1-9][0-9]?), (?P<y>[0-9]{{4}})": "{month} {d}, {y}",
    rf"(?P<d>[1-9][0-9]?) (?P<m>{_MONTH}) (?P<y>[0-9]{{4}})": "{d} {month} {y}",
}
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class Format(NamedTuple):
    """A regex without capturing groups and the function that pseudonymizes its matches."""

    pattern: str
    swap: Callable[[Feistel, str], str | None]


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    values = [int(digit) for digit in reversed(number)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def _pseudonymize_email(cipher: Feistel, value: str) -> str:
    """Pseudonymize an email address, keeping its TLD and mapping each domain consistently."""
    mailbox, domain = value.split("@")
    name, tld = domain.rsplit(".", 1)
    return f"{_permute_alphanumerics(cipher, mailbox, 'mailbox')}@{_permute_alphanumerics(cipher, name, 'domain')}.{tld}"


def _pseudonymize_international_email(cipher: Feistel, value: str) -> str | None:
    return None if re.search(_EMAIL, value) else _pseudonymize_email(cipher, value)


def _pseudonymize_iban(cipher: Feistel, value: str) -> str | None:
    def compute_check_digits(account: str) -> str:
        numeric = "".join(str(int(symbol, 36)) for symbol in f"{account}{value[:2]}00")
        return f"{98 - int(numeric) % 97:02}"

    if compute_check_digits(_extract_alphanumerics(value[4:])) != value[2:4]:
        return None
    account = _permute_alphanumerics(cipher, value[4:], value[:2])
    return value[:2] + compute_check_digits(_extract_alphanumerics(account)) + account


def _pseudonymize_card(cipher: Feistel, value: str) -> str | None:
    return (
        None
        if luhn_remainder(_extract_alphanumerics(value))
        else _permute_preserving_luhn(cipher, value)
    )


def _pseudonymize_mistyped_card(cipher: Feistel, value: str) -> str | None:
    return (
        _permute_preserving_luhn(cipher, value)
        if luhn_remainder(_extract_alphanumerics(value))
        else None
    )


def _permute_preserving_luhn(cipher: Feistel, value: str) -> str:
    number = _extract_alphanumerics(value)
    payload = _permute_alphanumerics(cipher, number[:-1], "card")
    return _apply_layout(
        value,
        f"{payload}{(luhn_remainder(number) - luhn_remainder(payload + '0')) % 10}",
    )


def _pseudonymize_ssn(cipher: Feistel, value: str) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match
    if not is_valid_ssn(value):
        return None
    while not is_valid_ssn(
        value := _permute_alphanumerics(cipher, value, "social security")
    ):
        pass
    return value


def _pseudonymize_phone(cipher: Feistel, value: str) -> str:
    """Permute at most the last ten digits, so numbers match with or without a country code."""
    number = _extract_alphanumerics(value)
    prefix_len = max(len(number) - 10, int(value.startswith("+")))
    return _apply_layout(
        value,
        number[:prefix_len]
        + _permute_alphanumerics(cipher, number[prefix_len:], "phone"),
    )


def _pseudonymize_ip_address(cipher: Feistel, value: str) -> str | None:
    octets = [int(part) for part in value.split(".")]
    valid_ranges = [_OCTETS_BY_LENGTH[len(part)] for part in value.split(".")]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(
        map(str, cipher.permute_symbols(octets, valid_ranges, "ip address"))
    )


def _pseudonymize_date(cipher: Feistel, value: str) -> str | None:
    candidates = (
        (re.fullmatch(pattern, value), fmt) for pattern, fmt in _DATE_FORMS.items()
    )
    parts, fmt = next(candidate for candidate in candidates if candidate[0])
    month = _MONTHS.index(parts["m"]) + 1 if parts["m"] in _MONTHS else int(parts["m"])
    try:
        ordinal = date(int(parts["y"]), month, int(parts["d"])).toordinal()
    except ValueError:
        return None
    if ordinal not in _DAYS:
        return None
    new_date = date.fromordinal(*cipher.permute_symbols([ordinal], [_DAYS], "date"))
    return fmt.format(
        y=new_date.year,
        m=new_date.month,
        d=new_date.day,
        month=_MONTHS[new_date.month - 1],
    )


def _permute_alphanumerics(cipher: Feistel, text: str, tweak: str) -> str:
    """Permute the letters and digits of ``text`` together, each within its own alphabet."""
    symbols = _extract_alphanumerics(text).translate(_TO_LOWER)
    return _apply_layout(
        text, cipher.permute_symbols(symbols, [*map(_alphabet, symbols)], tweak)
    )


def _alphabet(symbol: str) -> str:
    """Return the alphabet that ``symbol`` is permuted within.

    Non-ASCII symbols use the characters of the same Unicode category in their 128-code-point block.
    """
    if symbol.isascii():
        return digits if symbol.isdigit() else ascii_lowercase
    block = map(chr, range(ord(symbol) & ~127, (ord(symbol) | 127) + 1))
    return "".join(
        ch for ch in block if unicodedata.category(ch) == unicodedata.category(symbol)
    )


def _extract_alphanumerics(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _apply_layout(layout: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumerics in ``layout`` with ``symbols``, preserving ASCII uppercase."""
    replacements = iter(symbols)
    pairs = ((old, next(replacements) if old.isalnum() else old) for old in layout)
    return "".join(new.upper() if old in ascii_uppercase else new for old, new in pairs)


_SIXTEEN_DIGITS = "[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}"
_IN_WORD = rf"[^\W{UNSPACED_SCRIPTS}]"
_EMAIL = (
    rf"(?=[\w.%+-]{{1,64}}+@){_IN_WORD}(?:{_IN_WORD}|[.%+-])*+"
    rf"@(?:(?:{_IN_WORD}|-){{1,63}}+\.){{1,8}}[^\W\d_{UNSPACED_SCRIPTS}]{{2,24}}"
)

FORMATS = {
    "email": Format(_EMAIL, _pseudonymize_email),
    # An email address written in an unspaced script. The match also includes adjacent words.
    "international_email": Format(
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24}",
        _pseudonymize_international_email,
    ),
    "iban": Format(
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": Format(
        f"[0-9]{{13,19}}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}|{_SIXTEEN_DIGITS}",
        _pseudonymize_card,
    ),
    # A card number with one wrong digit fails the Luhn check but still exposes the real number.
    "mistyped_card": Format(_SIXTEEN_DIGITS, _pseudonymize_mistyped_card),
    "social_security": Format("[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    "phone": Format(
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[1-9](?:[ ()-]{0,2}[0-9]){7,14}",
        _pseudonymize_phone,
    ),
    "ip_address": Format(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _pseudonymize_ip_address),
    "date": Format(re.sub(r"\?P<.>", "?:", "|".join(_DATE_FORMS)), _pseudonymize_date),
}
