"""Candidate detection and feature extraction for the secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import ahocorasick

CONTEXT_CHARS = 48

# Prefixes of well-known credential formats.
KNOWN_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Words common in identifiers and placeholders. Callers can supply a larger dictionary.
DICTIONARY = tuple(
    "abstract access account adapter admin api application array auth base blog buffer build cache "
    "change class client code com config connection context controller count create data default "
    "delete dummy element enter env error event example factory fake field file final form get "
    "handler here home host http image index input insert item key list load local login mail main "
    "manager message model module name net node none null number object org output page parse pass "
    "password path placeholder post private process public read redacted release replace report "
    "request response result sample secret server service session set source static store stream "
    "string system table test text this time token type update user util value version view word "
    "write www your".split()
)

# This matches in or just before every candidate, so texts without a match can be skipped.
PREFILTER_PATTERN = r"[0-9=:]|[a-z][A-Z]|-----BEGIN"

_CREDENTIAL = (
    r"passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private).?key"
)
# Group 1 of each pattern captures a candidate: a private key, a password in a URL, or a value
# assigned to a credential-like name. Long tokens are candidates unless they look like one word.
_EXPLICIT_SECRET_PATTERNS = (
    re.compile(
        r"(-----BEGIN[A-Z ]{0,30}PRIVATE KEY[A-Z ]{0,10}-----"
        r"(?:(?:(?!-----).)*-----END[A-Z ]{0,50}-----|(?:\s+[A-Za-z0-9+/=]{16,})*))",
        re.DOTALL,
    ),
    re.compile(r"://[^\s:/@]{1,64}:([^\s/@]{4,})@"),
    re.compile(
        rf"""(?i)(?:{_CREDENTIAL})\w{{0,16}}["']? *[:=] *["']?([^\s"',;]{{6,}})"""
    ),
)
_LONG_TOKEN = re.compile(
    r"""[A-Za-z0-9][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-](?:==?(?![\w"'=]))?"""
)
_DIGIT_OR_CAMEL_CASE = re.compile(r"[0-9]|[a-z][A-Z]")

# Patterns for features derived from a candidate's surrounding text and file path.
_LEFT_CONTEXT_PATTERNS = {
    "after_credential_word": re.compile(
        rf"(?:{_CREDENTIAL}|auth|bearer)\w*\W+(?:is\W+)?$"
    ),
    "after_digest_word": re.compile(
        r"(?:checksum|commit|digest|etag|hash|(?<![a-z])id|integrity|md5|revision|sha\d*|uuid)\W+$"
    ),
    "is_assigned": re.compile(r"""[:=] *["']?$"""),
    "after_user_in_address": re.compile(r"://[^\s:/@]+:$"),
}
_PLACEHOLDER_KEYWORDS = re.compile(
    r"\b(?:dummy|example|fake|placeholder|sample)\b(?!\.)"
)
_PATH_PATTERNS = {
    "in_tests_or_docs": re.compile(
        r"(?<![a-z])(?:doc|example|fixture|readme|test)s?(?![a-z])"
    ),
    "in_settings": re.compile(r"\.env|config|credential|deploy|secret|settings"),
    "in_generated_file": re.compile(r"lock|\.min\.|\.sum$|\.svg$|vendor"),
}

FEATURE_NAMES = (
    "length",
    "transitions",
    "entropy",
    "digits",
    "capitals",
    "marks",
    "hex_digits",
    "longest_run",
    "dictionary_coverage",
    "known_prefix",
    *_LEFT_CONTEXT_PATTERNS,
    "example_nearby",
    *_PATH_PATTERNS,
)


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the ``(begin, end)`` spans of candidate secrets, merging overlapping matches."""
    explicit_spans = [
        match.span(1)
        for pattern in _EXPLICIT_SECRET_PATTERNS
        for match in pattern.finditer(text)
    ]
    token_spans = [
        match.span()
        for match in _LONG_TOKEN.finditer(text)
        if _DIGIT_OR_CAMEL_CASE.search(match[0])
    ]
    begin = end = 0
    for next_begin, next_end in sorted(explicit_spans + token_spans):
        if next_begin >= end:
            if end:
                yield begin, end
            begin = next_begin
        end = max(end, next_end)
    if end:
        yield begin, end


def _classify_char(character: str) -> str:
    if character.isalpha():
        return "capital" if character.isupper() else "small"
    return "digit" if character.isdigit() else "mark"


class Featurizer:
    """Extracts the features in ``FEATURE_NAMES`` from candidates, using the given dictionary."""

    def __init__(self, dictionary: Iterable[str] = DICTIONARY):
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._words.add_word(word.lower())
        self._words.make_automaton()

    def coverage(self, candidate: str) -> float:
        """Return the fraction of a candidate's characters covered by dictionary words."""
        matches = self._words.iter(candidate.lower()) if len(self._words) else ()
        covered = {
            end_index - offset
            for end_index, length in matches
            for offset in range(length)
        }
        return len(covered) / max(len(candidate), 1)

    def features(
        self, path: str, before: str, candidate: str, after: str
    ) -> list[float]:
        """Return a candidate's feature vector, given its file path and surrounding text."""
        length = max(len(candidate), 1)
        char_classes = list(map(_classify_char, candidate))
        char_counts = Counter(candidate)
        before, after = before[-CONTEXT_CHARS:].lower(), after[:CONTEXT_CHARS].lower()
        values = [
            len(candidate),
            sum(prev != curr for prev, curr in zip(char_classes, char_classes[1:]))
            / length,
            -sum(
                count / length * math.log2(count / length)
                for count in char_counts.values()
            ),
            *[
                char_classes.count(char_class) / length
                for char_class in ("digit", "capital", "mark")
            ],
            sum(char_counts[digit] for digit in "0123456789abcdefABCDEF") / length,
            max((len(list(run)) for _, run in groupby(candidate)), default=0) / length,
            self.coverage(candidate),
            candidate.startswith(KNOWN_PREFIXES),
            *[
                bool(pattern.search(before))
                for pattern in _LEFT_CONTEXT_PATTERNS.values()
            ],
            bool(_PLACEHOLDER_KEYWORDS.search(f"{before} {after}")),
            *[
                bool(pattern.search(path.lower()))
                for pattern in _PATH_PATTERNS.values()
            ],
        ]
        return list(map(float, values))
