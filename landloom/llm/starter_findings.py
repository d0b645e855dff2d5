"""Synthetic training data to bootstrap the secret scanner until a team has its own triaged findings.

Real leaked credentials cannot be distributed, so these examples are randomly generated in the formats of secrets and
common false positives. None of them is a working credential.
"""

from __future__ import annotations

import uuid
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from landloom.sources.namespace import create_literal_df

# Words that are common in identifiers and placeholders.
DICTIONARY = tuple(
    """access account action address admin alpha android api app application archive array auth backend backup base
    beta bucket buffer build cache change channel check class client cloud cluster code column config connection
    container content context control count create current custom data database default delete demo deploy device
    document domain dummy element email empty enable encode engine enter error event example export factory false
    feature field file filter first folder foobar format frame function group handler header hello here hidden home
    host image import index input insert instance item key label layer length library license line linux list local
    login manager master message method model module name network node none null number object option order output
    package page param password path placeholder platform policy port primary private process product profile project
    property provider public query random record redacted region release replace report request required resource
    response result sample schema search secret select server service session setting snapshot source stage state
    status storage stream string system table target task template test text time token true type undefined unknown
    update user value version view window with world your""".split()
)

LABELLED_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = ascii_letters + digits
_BASE64 = _BASE62 + "+/"

_SECRET_NAMES = "password passwd db_password pwd secret client_secret token access_token api_key apiKey auth_key".split()
_IDENTIFIER_NAMES = "commit sha256 md5 checksum digest etag request_id trace_id uuid integrity cache_key revision".split()
_ASSIGNMENTS = ("=", " = ", ": ", '="', ' = "', '": "', " = '", " => '")
_ANY_PATHS = (
    "",
    "",
    "",
    "web/page",
    "forum/thread",
    "src/main.py",
    "lib/client.js",
    "notes.txt",
)
_SECRET_PATHS = (
    "config/settings.yml",
    ".env",
    "deploy/production.properties",
    "tests/conftest.py",
)
_HARMLESS_PATHS = (
    "docs/readme.md",
    "tests/fixtures/data.json",
    "package-lock.json",
    "build.log",
    "config/app.yml",
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 3000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` labelled findings, half secrets and half false positives."""
    generator = _CandidateGenerator(seed)
    rows = []
    for i in range(count):
        is_secret = i % 2 == 0
        prefix, candidate = generator.secret() if is_secret else generator.look_alike()
        path = generator.choice(
            _ANY_PATHS + (_SECRET_PATHS if is_secret else _HARMLESS_PATHS)
        )
        comment = (
            " # example" if generator.random() < (0.03 if is_secret else 0.1) else ""
        )
        rows.append(
            (
                candidate,
                f"{generator.prose()} {prefix}",
                f"{comment} {generator.prose()}",
                path,
                is_secret,
            )
        )
    return create_literal_df(spark, rows, LABELLED_SCHEMA)


class _CandidateGenerator(Random):
    """Random generator of candidate strings and their preceding context."""

    def secret(self) -> tuple[str, str]:
        return self.choice(
            [
                (self.assignment(_SECRET_NAMES), self.digest()),
                (self.assignment(_SECRET_NAMES), self.string(_HEX, 10, 48)),
                (self.assignment(_SECRET_NAMES), self.opaque()),
                (self.assignment(_SECRET_NAMES), self.password()),
                (
                    self.choice(
                        ["", "", self.assignment(_SECRET_NAMES), "access_key_id = "]
                    ),
                    self.known_format(),
                ),
                ("", self.known_format()),
                self.choice(
                    [
                        ("Authorization: Bearer ", self.opaque()),
                        ("postgres://app:", self.password()),
                    ]
                ),
            ]
        )

    def look_alike(self) -> tuple[str, str]:
        unique_id = str(uuid.UUID(int=self.getrandbits(128)))
        return self.choice(
            [
                (
                    self.assignment(_IDENTIFIER_NAMES),
                    self.choice([self.digest(), self.opaque(), unique_id]),
                ),
                (
                    self.choice(["", "commit ", "revision "]),
                    self.choice([self.digest(), unique_id]),
                ),
                (
                    self.choice(["data:image/png;base64,", "ssh-rsa ", ""]),
                    self.string(_BASE64, 80, 400),
                ),
                (self.assignment(_SECRET_NAMES), self.placeholder()),
                (
                    self.choice(
                        [
                            "",
                            "Bearer ",
                            "postgres://app:",
                            self.assignment(_SECRET_NAMES),
                        ]
                    ),
                    self.placeholder(),
                ),
                (self.assignment(_SECRET_NAMES), self.expression()),
                (
                    self.choice(["", " = "]),
                    f"{self.identifier(3, 6)}{self.choice(['V2', '_x64', '-v10', '2d'])}",
                ),
            ]
        )

    def known_format(self) -> str:
        pem_body = "\n".join(
            self.string(_BASE64, 64, 64) for _ in range(self.randint(1, 12))
        )
        return self.choice(
            [
                "AKIA" + self.string(ascii_uppercase + digits, 16, 16),
                self.choice(["AKIA", "ASIA"])
                + self.string(ascii_uppercase + "234567", 16, 16),
                "ghp_" + self.string(_BASE62, 36, 36),
                self.choice(["glpat-", "sk_live_", "sk-"])
                + self.string(_BASE62, 24, 48),
                f"xoxb-{self.string(digits, 10, 13)}-{self.string(_BASE62, 24, 24)}",
                "AIza" + self.string(_BASE62 + "_-", 35, 35),
                "eyJ" + ".".join(self.string(_BASE62, 20, 80) for _ in range(3)),
                f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
            ]
        )

    def password(self) -> str:
        memorable = (
            self.syllables().capitalize()
            + self.string(digits, 1, 4)
            + self.string("!#$%&*@", 0, 2)
        )
        with_symbols = self.string(
            self.choice([_HEX, _HEX.upper(), _BASE62]), 8, 24
        ) + self.string("!#$%&*@.", 0, 3)
        return self.choice(
            [memorable, with_symbols, self.string(_BASE62 + "!#$%&*@", 8, 24)]
        )

    def placeholder(self) -> str:
        name = self.identifier(1, 4)
        mask_char = self.choice("xX*0.")
        masked = self.choice(
            [
                "AKIA" + "X" * 16,
                "ghp_" + "x" * 36,
                "sk_live_" + "0" * 24,
                "sk-" + "x" * 32,
            ]
        )
        sequential = self.choice(
            ["1234567890" + ascii_lowercase, ascii_lowercase, "abc123" * 4]
        )[: self.randint(6, 24)]
        templated = self.choice(
            ["<{}>", "${{{}}}", "{{{{{}}}}}", "your_{}_here"]
        ).format(name)
        return self.choice(
            [
                name,
                name,
                templated,
                templated,
                mask_char * self.randint(6, 40),
                masked,
                sequential,
            ]
        )

    def expression(self) -> str:
        name = self.identifier(1, 3).replace("-", "_")
        lookups = (
            "os.environ" + self.choice(["[", ".get("]),
            f"{self.syllables()}.{name}",
        )
        return self.choice(
            [*lookups, f"{name}()", f"${name.upper()}", self.syllables()]
        )

    def identifier(self, min_words: int, max_words: int) -> str:
        words = self.choices(DICTIONARY, k=self.randint(min_words, max_words))
        return self.choice(
            [
                "_".join(words),
                "-".join(words),
                "_".join(words).upper(),
                "".join(map(str.title, words)),
            ]
        )

    def assignment(self, names: list[str]) -> str:
        name = self.choice(names)
        return self.choice([name, name, name.upper()]) + self.choice(_ASSIGNMENTS)

    def digest(self) -> str:
        length = self.choice([32, 40, 64])
        return self.string(self.choice([_HEX, _HEX, _HEX.upper()]), length, length)

    def opaque(self) -> str:
        return self.string(
            self.choice([_BASE62, _BASE64, ascii_lowercase + digits]), 20, 64
        )

    def prose(self) -> str:
        return " ".join(
            self.choice([self.syllables(), self.choice(DICTIONARY)])
            for _ in range(self.randint(0, 6))
        )

    def syllables(self) -> str:
        return "".join(
            self.choice("bcdfghlmnprstv") + self.choice("aeiou")
            for _ in range(self.randint(3, 5))
        )

    def string(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
