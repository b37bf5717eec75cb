"""Synthetic labelled findings for bootstrapping a secret scanner.

Secrets are random by design, so training needs no real credentials. Positive examples are random
values in common formats, mostly assigned to credential-like names. Negative examples are common
false positives: checksums, identifiers, versions, paths, numbers and placeholders.
"""

import string
from collections.abc import Sequence
from random import Random

from skytally.llm.secret_network import Finding

# Key names used for credentials, and for non-secret values that look random.
SECRET_NAMES = (
    "access key",
    "api key",
    "auth",
    "auth token",
    "client secret",
    "credential",
    "db pass",
    "key",
    "passphrase",
    "password",
    "private key",
    "pwd",
    "secret",
    "secret key",
    "session key",
    "signing key",
    "token",
)
HARMLESS_NAMES = (
    "build",
    "checksum",
    "class",
    "commit",
    "digest",
    "etag",
    "file",
    "id",
    "name",
    "order",
    "path",
    "ref",
    "request id",
    "revision",
    "sha256",
    "user",
    "uuid",
    "version",
)
# Prefixes that identify well-known token types.
TOKEN_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Vocabulary for identifiers, paths and placeholders.
CODE_WORDS = (
    "account",
    "buffer",
    "change",
    "config",
    "data",
    "default",
    "example",
    "get",
    "handler",
    "here",
    "index",
    "list",
    "main",
    "request",
    "service",
    "test",
    "update",
    "user",
    "value",
    "your",
)

_HEX = string.digits + "abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits


class _FindingGenerator:
    def __init__(self, texts: Sequence[str], seed: int):
        self.random = Random(seed)
        self.prose = [text for text in texts if text.split()] or [" ".join(CODE_WORDS)]

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def words(self, count: int) -> list[str]:
        alpha_words = [
            word for word in self.random.choice(self.prose).split() if word.isalpha()
        ]
        ascii_words = [word.lower() for word in alpha_words if word.isascii()]
        return self.random.choices(
            self.random.choice([ascii_words or CODE_WORDS, CODE_WORDS]), k=count
        )

    def token(self) -> str:
        """Generate a token that is a secret in any context."""
        prefix = self.random.choice([*TOKEN_PREFIXES, *[""] * 6])
        if prefix in ("AKIA", "ASIA"):
            return prefix + self.characters(
                string.ascii_uppercase + string.digits, 16, 16
            )
        alphabet = _ALPHANUMERIC + self.random.choice(["", "", "+/", "-_"])
        return (
            prefix
            + self.characters(alphabet, 20, 60)
            + self.random.choice(["", "", "", "="])
        )

    def password(self) -> str:
        if self.random.random() < 0.5:
            return self.characters(
                _ALPHANUMERIC + self.random.choice(["", "!#$%&*@"]), 8, 20
            )
        stem = self.random.choice([str.title, str.lower])("".join(self.words(2)))[:12]
        return (
            stem
            + self.characters(string.digits, 1, 4)
            + self.random.choice(["", "!", "#"])
        )

    def digest(self) -> str:
        """Generate a hex or UUID-like value whose key name determines whether it is a secret."""
        if self.random.random() < 0.3:
            return "-".join(
                self.characters(_HEX, size, size) for size in (8, 4, 4, 4, 12)
            )
        return self.characters(self.random.choice([_HEX, _HEX, _HEX.upper()]), 16, 64)

    def ordinary(self) -> str:
        """Generate a value that is not a secret in any context."""
        choice = self.random.choice
        words = self.words(self.random.randint(2, 4))
        numbers = [str(self.random.randrange(256)) for _ in range(4)]
        candidates = (
            words[0]
            + "".join(map(str.title, words[1:]))
            + choice(["", "", "2", "V3", "64"]),
            choice([str.lower, str.upper])(choice("_-").join(words))
            + choice(["", "_1", "-2019"]),
            "/".join(["", *words, numbers[0]]) + choice(["", ".html", ".txt", "/"]),
            f"{choice(['', '//'])}{words[0]}{choice(['', numbers[0]])}.example.{choice(['com', 'org'])}",
            choice([str.lower, str.upper])(f"{words[0]}{words[1]}.{numbers[0]}"),
            f"{words[0]}-{'.'.join(numbers[:3])}{choice(['', '.tar.gz', '-rc1'])}",
            ".".join(numbers),
            self.characters(string.digits, 8, 20),
            "-".join(self.characters(string.digits, 2, 4) for _ in range(4)),
            choice("xX*") * self.random.randint(8, 32),
        )
        return choice(candidates)

    def placed(self, value: str, name: str | None) -> Finding:
        """Insert `value` at a word boundary in a sample text, optionally assigned to `name`."""
        choice = self.random.choice
        text = self.random.choice(self.prose)
        offset = text.rfind(" ", 0, self.random.randint(0, len(text))) + 1
        prefix, quote = "", choice(["", "", '"', "'"])
        if name:
            cased_name = choice([str.lower, str.lower, str.upper, str.title])(name)
            prefix = cased_name.replace(" ", choice(["_", "_", "-", "", " "]))
            prefix += choice([" = ", " = ", "=", "=", ": ", ": ", '": ', " ", " is "])
        before = choice(
            [text[:offset], text[:offset], text[:offset], text[:offset] + "\n", ""]
        )
        after = (
            choice([" ", " ", " ", "\n", ", ", ". ", "; ", "!! "])
            + text[offset : offset + 16]
        )
        return Finding(
            before[-40:] + prefix + quote,
            value,
            quote + choice([after, after, after, ""]),
        )

    def secret(self) -> Finding:
        draw = self.random.random()
        name = self.random.choice(SECRET_NAMES)
        if draw < 0.25:
            return self.placed(self.token(), None)
        value = self.random.choice([self.token, self.password, self.digest])()
        if draw < 0.32:
            user, host = self.words(2)
            scheme = self.random.choice(["https", "postgres", "mysql", "redis", "ftp"])
            return Finding(f" {scheme}://{user}:", self.password(), f"@{host}.example")
        if draw < 0.38:
            return self.placed(value, None)._replace(before="Authorization: Bearer ")
        return self.placed(value, name)

    def lookalike(self) -> Finding:
        draw = self.random.random()
        name = self.random.choice(HARMLESS_NAMES)
        if draw < 0.35:
            return self.placed(self.digest(), self.random.choice([name, name, None]))
        if draw < 0.45:
            name = self.random.choice(SECRET_NAMES)
            key = name.replace(" ", "_")
            placeholders = [
                f"your_{key}_here",
                f"${{{key.upper()}}}",
                f"<{key}>",
                "x" * 16,
            ]
            return self.placed(self.random.choice(placeholders), name)
        return self.placed(self.ordinary(), self.random.choice([name, None, None]))


def generate_findings(
    texts: Sequence[str], count: int, seed: int
) -> list[tuple[Finding, bool]]:
    """Generate `count` (finding, is_secret) pairs, half of them secrets, with `texts` as context."""
    generator = _FindingGenerator(texts, seed)
    labels = (i % 2 == 0 for i in range(count))
    return [
        (generator.secret() if label else generator.lookalike(), label)
        for label in labels
    ]
