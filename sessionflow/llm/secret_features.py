"""Regex patterns for candidate secrets and feature extraction for the random forest classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    greatest,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

# Credential prefixes of well-known services.
PREFIXES = {
    "aws": "(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github": "gh[pousr]_|github_pat_",
    "gitlab": "glpat-",
    "google": "AIza",
    "jwt": r"eyJ[\w-]{8,}+\.",
    "npm": "npm_",
    "private_key": "-----BEGIN",
    "slack": "xox[abprs]-",
    "stripe": "[rs]k_live_",
}

# Context keywords that indicate credentials, harmless random identifiers and placeholder values.
CREDENTIAL_WORDS = (
    "auth bearer credential key passphrase passwd password pwd secret token"
)
IDENTIFIER_WORDS = (
    "base64 build checksum commit digest etag fingerprint guid hash id integrity md5 nonce public "
    "request rev revision sha sha1 sha256 sha512 trace uuid version"
)
PLACEHOLDER_WORDS = (
    "changeme dummy example fake here placeholder redacted replace sample todo your"
)

# Path keywords for files that are likely, or unlikely, to contain real credentials.
SENSITIVE_PATHS = (
    "conf config credentials deploy env ini prod properties secrets settings"
)
HARMLESS_PATHS = "changelog doc docs example examples fixtures lock mock readme sum test tests vendor"

# Common words in identifiers, paths and prose. Random strings have low dictionary coverage.
DICTIONARY = """
    abstract access account action adapter admin api app array assets auth base bean buffer builder
    cache change check class client code com common component config connection content context
    controller core create current data default delete dev doc element empty entry env environ error
    event exception factory false field file filter format from function get handler header home
    host html http image index info input insert instance interface item java json key lib list load
    local log main manager max message method model module name new node none not null number object
    option org output package page param parser pass path pool port private process property
    provider proxy public query read release request require resource response result secret server
    service session set setting share size source src state static status store stream string system
    table target test text the time token true type undefined update url user usr util value var
    view with word write www
"""

_ANY_PREFIX = "|".join(PREFIXES.values())
_ASSIGNMENT = r"""[:=][ \t]{0,3}["']?"""
_CREDENTIAL_NAME = (
    rf"""(?i:{"|".join(CREDENTIAL_WORDS.split())})[sS]?["']?[ \t]{{0,3}}"""
)
_TOKEN = r"[\w+/.-]"

# No alternative backtracks beyond its own match, so scanning takes linear time.
CANDIDATE = "(?<![A-Za-z0-9])(?:{})".format(
    "|".join(
        [
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
            r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
            r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{3,}+(?=@)",
            rf"""(?<={_ASSIGNMENT})(?<={_CREDENTIAL_NAME}{_ASSIGNMENT})[^\s"'`,;]{{6,}}+""",
            rf"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?={_ANY_PREFIX}|{_TOKEN}*?(?:\d|[a-z][A-Z]))"
            rf"{_TOKEN}*[\w+/-]={{0,2}}",
        ]
    )
)


def detect_secret_kind(value: Column) -> Column:
    """Return the service whose credential prefix matches ``value``, or "generic" if none does."""
    matches = (
        when(value.rlike(f"^(?:{prefix})"), name) for name, prefix in PREFIXES.items()
    )
    return coalesce(*matches, lit("generic"))


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a feature vector from a candidate, its context and its path. Nulls count as empty."""
    value, before, after, path = (
        coalesce(col, lit("")) for col in (value, before, after, path)
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    shape_features = [
        length,
        size(array_distinct(split(value, ""))),
        match_ratio(r"\d"),
        match_ratio("[A-Z]"),
        match_ratio("[_./-]"),
        value.rlike("^[0-9a-fA-F-]++$"),
        value.rlike(f"^(?:{_ANY_PREFIX})"),
        value.rlike(r"^[$<{%]|[(\[]"),
    ]
    transition_features = [
        match_ratio(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Za-z])|\d(?=\D)"),
        match_ratio("(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"),
        match_ratio(r"(.)(?=\1)"),
    ]
    coverage_features = [
        match_ratio(_alternation_pattern(DICTIONARY + PLACEHOLDER_WORDS)),
        match_ratio(_alternation_pattern(PLACEHOLDER_WORDS)),
    ]
    path_features = [
        path.rlike(_whole_word_pattern(SENSITIVE_PATHS)),
        path.rlike(_whole_word_pattern(HARMLESS_PATHS)),
    ]
    context_features = [
        before.rlike(
            rf"{_alternation_pattern(CREDENTIAL_WORDS)}[sS]?(?: is)?\W{{1,6}}\z"
        ),
        before.rlike(rf"{_whole_word_pattern(IDENTIFIER_WORDS)}(?:_key)?\W{{1,6}}\z"),
        concat_ws(" ", before, after).rlike(_whole_word_pattern(PLACEHOLDER_WORDS)),
        before.rlike(rf"{_ASSIGNMENT}\z"),
        before.rlike(r"""["']\z"""),
        before.rlike(r"://[^\s/]+:\z") & after.startswith("@"),
    ]
    all_features = (
        shape_features
        + transition_features
        + coverage_features
        + path_features
        + context_features
    )
    return array(*(feature.cast("double") for feature in all_features))


def _alternation_pattern(words: str) -> str:
    return f"(?i:{'|'.join(sorted(words.split(), key=len, reverse=True))})"


def _whole_word_pattern(words: str) -> str:
    return f"(?<![A-Za-z]){_alternation_pattern(words)}(?![A-Za-z])"
