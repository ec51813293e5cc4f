"""Synthetic labelled findings to bootstrap a secret model until reviewed scan results exist.

Every value is randomly generated to resemble a credential or a common false positive. None is real.
"""

import json
import string
import uuid
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.secret_scan import SecretModel, get_frequent_words

# Words commonly used in identifiers, paths and placeholders.
CODE_WORDS = """access account admin application assets auth build cache client config connection
controller create data database default environ factory file handler here images index input load
local main manager message model name none null object options password path private production
provider public read release request required response secret self server service session settings
static storage store string test token true type update user utils value version""".split()

_CREDENTIAL_NAMES = """password passwd DB_PASSWORD secret client_secret SECRET_KEY token
access_token authToken api_key apiKey API_KEY key credentials""".split()
_HARMLESS_NAMES = (
    """commit revision sha1 sha256 md5 hash checksum digest ETag fingerprint integrity
id request_id uuid order public_key""".split()
)
_ASSIGNMENT_TEMPLATES = [
    '{} = "|"',
    "{} = '|'",
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
    "{} is |",
]
_CONFIG_FILES = [
    ".env",
    "config/production.yaml",
    "deploy/secrets.ini",
    "app/settings.py",
]
_SAMPLE_FILES = [
    "README.md",
    "docs/setup.md",
    "tests/fixtures/user.json",
    "package-lock.json",
]
_OTHER_FILES = [
    "",
    "web",
    "forum",
    "src/client.js",
    "lib/main.go",
    "notes.txt",
    "crawl/part-7",
]
_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits


def train_starter_model(documents: DataFrame) -> SecretModel:
    """Train on synthetic findings, adding the documents' frequent words to the dictionary."""
    words = [*CODE_WORDS, *get_frequent_words(documents)]
    return SecretModel.fit(
        generate_starter_findings(documents.sparkSession, words), words
    )


def generate_starter_findings(
    spark: SparkSession,
    words: Sequence[str] = CODE_WORDS,
    count: int = 3000,
    seed: int = 0,
) -> DataFrame:
    """Generate `count` findings in the `SecretModel.fit` schema, using `words` for context."""
    generator = _FindingGenerator(Random(seed), words)
    findings_json = json.dumps([generator.finding() for _ in range(count)])
    fields = (
        "value: string, before: string, after: string, path: string, is_secret: boolean"
    )
    findings = F.from_json(F.lit(findings_json), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(findings))


class _FindingGenerator:
    def __init__(self, rng: Random, words: Sequence[str]) -> None:
        self._random, self._words = rng, words

    def finding(self) -> dict[str, str | bool]:
        choice = self._random.choice
        credential_template = choice(_ASSIGNMENT_TEMPLATES).format(
            choice(_CREDENTIAL_NAMES)
        )
        harmless_template = choice([*_ASSIGNMENT_TEMPLATES, "{} |"]).format(
            choice(_HARMLESS_NAMES)
        )
        url_template = (
            f"postgres://{choice(CODE_WORDS)}:|@db.example.com/{choice(CODE_WORDS)}"
        )
        secrets = [
            (self._service_key(), choice([credential_template, "|"])),
            (self._random_token(), credential_template),
            (
                self._random_token(),
                choice([credential_template, "Authorization: Bearer |", url_template]),
            ),
            (
                self._password(),
                choice([credential_template, credential_template, url_template]),
            ),
        ]
        false_positives = [
            (self._random_token(), harmless_template),
            (self._random_token(), choice(["|", "|.png", "|  release.tar.gz"])),
            (self._serial_number(), choice([harmless_template, "|"])),
            (
                self._identifier(),
                choice([credential_template, harmless_template, "|", "|(", "|.html"]),
            ),
            (
                self._placeholder(),
                choice([credential_template, credential_template, url_template]),
            ),
        ]
        is_secret = self._random.random() < 0.4
        value, template = choice(secrets if is_secret else false_positives)
        oversampled_paths = _CONFIG_FILES if is_secret else _SAMPLE_FILES
        prefix, suffix = template.split("|")
        return {
            "value": value,
            "before": self._phrase(" ", 0, 3) + choice([" ", ". ", "\n"]) + prefix,
            "after": suffix + choice([" ", "\n"]) + self._phrase(" ", 0, 3),
            "path": choice(
                [*_OTHER_FILES, *_CONFIG_FILES, *_SAMPLE_FILES, *oversampled_paths]
            ),
            "is_secret": is_secret,
        }

    def _service_key(self) -> str:
        def random_chars(length: int) -> str:
            return self._drawn(_ALPHANUMERIC, length)

        pem_label = self._random.choice(["PRIVATE KEY", "RSA PRIVATE KEY"])
        pem_body = "\n".join(
            random_chars(64) for _ in range(self._random.randint(2, 8))
        )
        keys = [
            f"AKIA{random_chars(16).upper()}",
            f"AIza{random_chars(35)}",
            f"ghp_{random_chars(36)}",
            f"glpat-{random_chars(20)}",
            f"xoxb-{self._drawn(string.digits, 12)}-{random_chars(24)}",
            f"sk_live_{random_chars(24)}",
            f"sk-{random_chars(48)}",
            f"eyJ{random_chars(33)}.eyJ{random_chars(60)}.{random_chars(43)}",
            f"-----BEGIN {pem_label}-----\n{pem_body}\n-----END {pem_label}-----",
        ]
        return self._random.choice(keys)

    def _random_token(self) -> str:
        alphabet = self._random.choice(
            [_HEX, _HEX, _ALPHANUMERIC, _ALPHANUMERIC + "+/"]
        )
        return self._drawn(alphabet, self._random.choice([16, 20, 24, 32, 40, 48, 64]))

    def _password(self) -> str:
        generated = self._drawn(_ALPHANUMERIC + "!#&_", self._random.randint(8, 18))
        word_based = (
            self._phrase("", 1, 1).title() + self._drawn(string.digits, 3) + "!"
        )
        return self._random.choice(
            [generated, generated, word_based, word_based[:-2].lower()]
        )

    def _serial_number(self) -> str:
        random_uuid = str(uuid.UUID(int=self._random.getrandbits(128)))
        digits = self._drawn(string.digits, self._random.randint(16, 22))
        return self._random.choice(
            [random_uuid, digits, f"DE{digits}", f"2019-{digits}"]
        )

    def _identifier(self) -> str:
        pascal_case = self._phrase(" ", 2, 5).title().replace(" ", "")
        delimited = self._phrase(self._random.choice("_-/."), 2, 5)
        numbered = f"{delimited}/{self._drawn(string.digits, 4)}"
        plain = self._phrase("", 1, 2) + self._random.choice(["", ".", "!", ")"])
        return self._random.choice(
            [pascal_case, delimited, delimited.upper(), numbered, plain]
        )

    def _placeholder(self) -> str:
        name = self._random.choice(_CREDENTIAL_NAMES)
        placeholders = [
            f"your_{name}_here",
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"os.environ[{name}]",
        ]
        return self._random.choice(
            [*placeholders, "x" * 20, "********", "changeme", "[REDACTED]"]
        )

    def _phrase(self, separator: str, min_words: int, max_words: int) -> str:
        words = self._random.choice([self._words, CODE_WORDS])
        return separator.join(
            self._random.choices(words, k=self._random.randint(min_words, max_words))
        )

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))
