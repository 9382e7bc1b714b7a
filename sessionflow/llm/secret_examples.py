"""Synthetic labelled findings to bootstrap training until a team has triaged its own.

Every value is randomly generated in the format of a credential or a common false positive. None
is a real credential.
"""

import random
import uuid
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm import secret_features as lexicon
from sessionflow.llm.columns import constant_table

FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
_ALPHANUMERIC = ascii_letters + digits
_BASE_64 = _ALPHANUMERIC + "+/"


def generate_synthetic_findings(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings matching ``FINDING_SCHEMA``, deterministically from ``seed``."""
    generator = _ExampleGenerator(seed)
    return constant_table(
        spark, [generator.finding() for _ in range(count)], FINDING_SCHEMA
    )


class _ExampleGenerator(random.Random):
    def finding(self) -> dict:
        """Generate a finding whose label depends on both its value type and its context."""
        secrets = [
            (self.service_key, self.any_setting),
            (self.random_string, self.credential_setting),
            (self.random_string, self.credential_setting),
            (self.random_string, self.quoted_setting),
            (self.password, self.credential_setting),
            (self.password, self.address_setting),
        ]
        false_positives = [
            (self.random_string, self.identifier_setting),
            (self.digest, self.prose_setting),
            (self.placeholder, self.credential_setting),
            (self.placeholder, self.choice([self.address_setting, self.any_setting])),
            (self.code, self.credential_setting),
            (self.name, self.any_setting),
            (self.name, self.prose_setting),
        ]
        is_secret = self.random() < 0.45
        make_value, make_context = self.choice(
            secrets if is_secret else false_positives
        )
        before, after = make_context()
        use_sensitive_path = is_secret == (self.random() < 0.7)
        folder = self.word(
            lexicon.SENSITIVE_PATHS if use_sensitive_path else lexicon.HARMLESS_PATHS
        )
        return {
            "path": self.choice(["", self.word(), f"{folder}/{self.word()}"]),
            "before": f"{self.word()} {self.syllables()} {before}",
            "value": make_value(),
            "after": f"{after} {self.syllables()}",
            "is_secret": is_secret,
        }

    def service_key(self) -> str:
        def random_alnum(length: int) -> str:
            return self.text(_ALPHANUMERIC, length)

        pem_label = self.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
        pem_body = "\n".join(self.text(_BASE_64, 64) for _ in range(self.randint(1, 5)))
        return self.choice(
            [
                "AKIA" + self.text(ascii_uppercase + "234567", 16),
                self.choice(["ghp_", "gho_", "npm_", "AIza"]) + random_alnum(36),
                self.choice(["glpat-", "sk_live_"]) + random_alnum(24),
                f"xoxb-{self.text(digits, 12)}-{self.text(digits, 12)}-{random_alnum(24)}",
                f"eyJ{random_alnum(30)}.eyJ{random_alnum(60)}.{random_alnum(43)}",
                f"-----BEGIN {pem_label}-----\n{pem_body}\n-----END {pem_label}-----",
            ]
        )

    def random_string(self) -> str:
        mixed_case = self.text(
            self.choice([_ALPHANUMERIC, _BASE_64]), self.randint(16, 64)
        )
        lowercase = self.text(ascii_lowercase + digits, self.randint(16, 40))
        return self.choice(
            [self.digest(), self.digest(), mixed_case, mixed_case + "==", lowercase]
        )

    def digest(self) -> str:
        hex_digest = self.text(digits + "abcdef", self.choice([20, 24, 32, 40, 40, 64]))
        uuid_str = str(uuid.UUID(int=self.getrandbits(128)))
        return self.choice([hex_digest, hex_digest, hex_digest.upper(), uuid_str])

    def password(self) -> str:
        pronounceable = f"{self.syllables().title()}{self.randint(1, 9999)}{self.choice(['', '!', '#'])}"
        return self.choice(
            [pronounceable, self.text(_ALPHANUMERIC + "!#*", self.randint(8, 20))]
        )

    def placeholder(self) -> str:
        marker = self.word(lexicon.PLACEHOLDER_WORDS)
        name = self.word(lexicon.CREDENTIAL_WORDS)
        phrase = self.choice("_-").join(self.sample([marker, name, self.word()], 3))
        masked = self.choice(["", "ghp_", "AKIA"]) + self.choice("xX0*") * self.randint(
            8, 40
        )
        example_key = "AKIA" + self.text(ascii_uppercase + "234567", 9) + "EXAMPLE"
        return self.choice(
            [marker, name, phrase, phrase.upper(), f"<{phrase}>", masked, example_key]
        )

    def code(self) -> str:
        prefix = self.word()
        suffix = self.choice([self.word(), self.syllables()])
        variable = f"{prefix}_{suffix}"
        lookups = [
            f"{prefix}.{suffix}(",
            f"{prefix}.{suffix}[",
            f"${{{variable.upper()}}}",
        ]
        return self.choice(
            [*lookups, prefix + suffix.title(), variable, suffix, suffix.title()]
        )

    def name(self) -> str:
        parts = [
            self.choice([self.word, self.syllables])()
            for _ in range(self.randint(3, 6))
        ]
        number = self.randint(1, 2030)
        camel_case = "".join(part.title() for part in parts)
        joined = self.choice(["/", "-", "_", ".", ""]).join(parts)
        versioned = f"{parts[0]}-{number}.{self.randint(0, 20)}.{self.randint(0, 9)}-x86_64.{parts[1]}"
        variants = [
            camel_case,
            f"{camel_case}{number}",
            f"{joined}.{number}",
            versioned,
        ]
        url = f"//www.{parts[0]}.com/{number}/{joined}"
        serial = self.text(digits, self.randint(20, 40))
        return self.choice([*variants, variants[2].upper(), url, serial])

    def credential_setting(self) -> tuple[str, str]:
        name = self.choice(["", f"{self.word()}_"]) + self.word(
            lexicon.CREDENTIAL_WORDS
        )
        return self.choice(
            [*[self.assignment(name)] * 6, ("Bearer ", ""), (f"{name} is ", "")]
        )

    def identifier_setting(self) -> tuple[str, str]:
        name = self.choice(["", f"{self.word()}_"]) + self.word(
            lexicon.IDENTIFIER_WORDS
        )
        return self.choice([*[self.assignment(name)] * 3, (f"{name} ", "")])

    def quoted_setting(self) -> tuple[str, str]:
        return f'{self.syllables()} = "', '"'

    def address_setting(self) -> tuple[str, str]:
        return (
            f"{self.choice(['https', 'postgres'])}://{self.word()}:",
            f"@{self.word()}",
        )

    def prose_setting(self) -> tuple[str, str]:
        return self.choice([("", ""), ("", "."), ("(", ")"), ("", "@"), ("https:", "")])

    def any_setting(self) -> tuple[str, str]:
        named_contexts = [
            self.credential_setting,
            self.identifier_setting,
            self.quoted_setting,
        ]
        return self.choice([*named_contexts, self.prose_setting, self.prose_setting])()

    def assignment(self, name: str) -> tuple[str, str]:
        quote = self.choice(['"', "'", ""])
        separator = self.choice(["=", " = ", ": "])
        return (
            f"{self.choice([name, name.upper(), quote + name + quote])}{separator}{quote}",
            quote,
        )

    def syllables(self) -> str:
        onsets = (
            self.word("b ch d g l m n nd r s st t th w")
            for _ in range(self.randint(2, 4))
        )
        return "".join(onset + self.choice("aeiou") for onset in onsets)

    def word(self, words: str = lexicon.DICTIONARY) -> str:
        return self.choice(words.split())

    def text(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
