"""Synthetic labelled findings to bootstrap the secret classifier until reviewed data exists.

They are randomly generated in the formats of credentials and of common false positives. None of
them is, or ever was, a real credential.
"""

import random
import string
import uuid

import pyarrow as pa

from ledgertide.llm.secret_features import DICTIONARY, KNOWN_PREFIXES

FINDING_COLUMNS = ("path", "before", "candidate", "after", "is_secret")

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_SECRET_NAMES = (
    "access_key api_key auth_token client_secret passwd password secret token".split()
)
_DIGEST_NAMES = (
    "checksum commit digest etag hash integrity request_id revision sha256 uuid".split()
)
_ASSIGNMENTS = ((' = "', '"'), ("='", "'"), ("=", ""), (": ", ""), ('": "', '",'))
_ANY_PATHS = (
    "",
    "",
    "web",
    "forum",
    "src/main.py",
    "lib/client.js",
    "notes.txt",
    "config.yaml",
)
_SECRET_PATHS = (*_ANY_PATHS, ".env", "deploy/settings.py", "tests/live.py")
_NON_SECRET_PATHS = (
    *_ANY_PATHS,
    "docs/usage.md",
    "tests/fixtures.py",
    "package-lock.json",
)


class _SyntheticFindingGenerator(random.Random):
    """Generates random candidates and their context as ``(before, candidate, after)`` tuples."""

    def characters(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def words(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self.choices(DICTIONARY, k=self.randint(min_words, max_words))
        )

    def prose(self) -> str:
        return " ".join(
            self.characters(string.ascii_lowercase, 2, 4, 7) for _ in range(4)
        )

    def random_string(self) -> str:
        alphabet = self.choice(
            [_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _ALPHANUMERIC + "+/"]
        )
        return self.characters(alphabet, 20, 24, 32, 40, 44, 64)

    def assigned(self, names: list[str], value: str) -> tuple[str, str, str]:
        name, (opening, closing) = self.choice(names), self.choice(_ASSIGNMENTS)
        return self.choice([name, name.upper()]) + opening, value, closing

    def secret(self) -> tuple[str, str, str]:
        password = self.characters(_ALPHANUMERIC + "!#$%&*?", *range(8, 21))
        prefix = self.choice(KNOWN_PREFIXES)
        if prefix.startswith("-"):
            body = "\n".join(
                self.characters(_ALPHANUMERIC + "+/", 64) for _ in range(12)
            )
            body = body[: self.randint(60, len(body))]
            prefixed_secret = (
                f"{prefix} PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
            )
        elif prefix.isupper():
            prefixed_secret = prefix + self.characters(
                string.ascii_uppercase + string.digits, 16
            )
        else:
            prefixed_secret = prefix + self.characters(
                _ALPHANUMERIC + "-_", 24, 36, 48, 120
            )
        variants = [
            self.assigned(_SECRET_NAMES, self.random_string()),
            self.assigned(_SECRET_NAMES, self.random_string()),
            self.assigned(
                _SECRET_NAMES,
                self.choice([password, password, prefixed_secret, self.uuid()]),
            ),
            ("Authorization: Bearer ", self.random_string(), ""),
            (
                f"postgres://{self.words('_', 1, 2)}:",
                password,
                f"@{self.words('.', 2, 3)}/",
            ),
            ("", prefixed_secret, ""),
        ]
        return self.choice(variants)

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def look_alike(self) -> tuple[str, str, str]:
        number = str(self.randrange(100))
        placeholders = [
            self.words(self.choice(["_", "-", ""]), 1, 4),
            self.choice(["<{}>", "${{{}}}", "[{}]", "{}"]).format(
                self.words("_", 1, 3).upper()
            ),
            self.choice(["", *KNOWN_PREFIXES[1:]])
            + self.choice("xX*0") * self.randint(8, 40),
            f"{self.words('.', 2, 3)}{self.choice(['', '(', '()', '['])}",
        ]
        identifiers = [
            self.characters(string.digits, *range(16, 24)),
            self.characters(_HEX, 32, 40, 64),
            self.uuid(),
            self.words(" ", 3, 5).title().replace(" ", "") + self.choice(["", number]),
            f"{self.words('', 1, 1)}{number}.{self.words('.', 2, 3)}",
            f"{self.words(self.choice('/-_'), 2, 5)}-{self.randrange(2000, 2030)}.{number}",
        ]
        variants = [
            self.assigned(
                _DIGEST_NAMES, self.choice([self.random_string(), self.uuid()])
            ),
            (f"{self.choice(_DIGEST_NAMES)} ", self.random_string(), ""),
            self.assigned(_SECRET_NAMES, self.choice(placeholders)),
            self.assigned(_SECRET_NAMES, self.choice(placeholders)),
            ("", self.choice(identifiers), ""),
            ("", self.choice(identifiers), ""),
            self.assigned(["name", "class", "file"], self.choice(identifiers)),
        ]
        return self.choice(variants)


def generate_synthetic_findings(count: int = 3000, seed: int = 0) -> pa.Table:
    """Generate rows of ``FINDING_COLUMNS``, half of them secrets. Deterministic for a given seed."""
    generator = _SyntheticFindingGenerator(seed)
    findings = []
    for i in range(count):
        is_secret = i % 2 == 0
        before, candidate, after = (
            generator.secret() if is_secret else generator.look_alike()
        )
        path = generator.choice(_SECRET_PATHS if is_secret else _NON_SECRET_PATHS)
        context = f"{generator.prose()} {before}", f"{after} {generator.prose()}"
        findings.append((path, context[0], candidate, context[1], is_secret))
    return pa.table(dict(zip(FINDING_COLUMNS, zip(*findings))))
