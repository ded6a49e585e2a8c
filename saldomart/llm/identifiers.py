"""Rule-based PII detection and candidate identifier extraction for a single text."""

from collections.abc import Iterator
from typing import NamedTuple

import regex
import xxhash


class Mention(NamedTuple):
    """A span in code points, end exclusive. ``kind`` is set only for rule matches."""

    kind: str | None
    start: int
    end: int
    instance: int
    patterns: list[str]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# on very long runs of letters or digits.
_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9]++)++", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
RULE_KINDS = tuple(_RULES)

# Every mention contains one of these characters, so texts without them can be skipped.
IDENTIFIER_HINT_PATTERN = "[0-9@_]"
_CANDIDATE = regex.compile(
    rf"(?<![\w@.+/-])(?=[\w@.+/-]*?{IDENTIFIER_HINT_PATTERN})[\w@.+/-]++(?:(?<=[0-9]) [0-9][0-9./-]*+)*+"
)
_CANDIDATE_LENGTHS = range(6, 65)
_CONTEXT_WORD = regex.compile(r"\p{L}+")
_CONTEXT_CHARS = 60
_MASK_CHAR = "\0"


def find_mentions(text: str) -> list[Mention]:
    """Return rule matches ordered by kind and start, then candidate identifiers outside them.

    Each rule finds its leftmost non-overlapping matches and drops those that fail validation.
    """
    rule_matches = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
    masked_text = _mask_spans(text, sorted(span for _, *span in rule_matches))
    spans = [
        *rule_matches,
        *((None, start, end) for start, end in _find_candidates(masked_text)),
    ]
    return [
        Mention(
            kind,
            start,
            end,
            _hash_value(text[start:end]),
            _context_patterns(masked_text, start, end),
        )
        for kind, start, end in spans
    ]


def _mask_spans(text: str, spans: list[list[int]]) -> str:
    parts, cursor = [], 0
    for start, end in spans:
        parts += [text[cursor:start], _MASK_CHAR * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        length = len(match[0].rstrip("./-"))
        if length in _CANDIDATE_LENGTHS:
            yield match.start(), match.start() + length


def _hash_value(value: str) -> int:
    """Hash an identifier so that it is never written to intermediate files in plaintext."""
    return xxhash.xxh3_64_intdigest(value.lower().encode()) >> 1


def _context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, e.g. ``call _`` and ``_ for``, stopping at rule matches."""
    left = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition(_MASK_CHAR)[2]
    right = text[end : end + _CONTEXT_CHARS].partition(_MASK_CHAR)[0]
    left_words = _CONTEXT_WORD.findall(left.lower())[-2:]
    right_words = _CONTEXT_WORD.findall(right.lower())
    left_patterns = [
        " ".join([*left_words[offset:], "_"]) for offset in range(len(left_words))
    ]
    return [*left_patterns, *(f"_ {word}" for word in right_words[:1])]
