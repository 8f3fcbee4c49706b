"""Password strength estimation based on zxcvbn (Wheeler, 2016).

The model assumes an attacker combines dictionary words, dates, repeats and keyboard walks, and
brute-forces the rest. A segment's cost is the logarithm of its guess count, so costs are additive,
and dynamic programming finds the minimum-cost segmentation in time linear in the value's length.
"""

import re
import string
from collections.abc import Iterator, Mapping
from math import inf, log2
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 24

# Common passwords, then placeholders used for secrets in examples, most likely first.
COMMON_PASSWORDS = """
    password secret admin letmein welcome monkey dragon master login iloveyou sunshine princess
    football baseball shadow superman trustno hunter hello freedom whatever summer winter spring
    autumn love root guest user test default changeme change example sample dummy placeholder
    redacted hidden required optional missing invalid expired incorrect correct wrong unknown
    none null empty true false string value token key api access your here enter insert todo pass
""".split()
# US keyboard rows, unshifted and shifted.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(SHIFTED_KEYBOARD))
_NEIGHBOUR_OFFSETS = frozenset([(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)])
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_NUM_SYMBOLS = 33

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "(?:3[01]|[12][0-9]|0?[1-9])"
# Date formats, each paired with the size of its search space.
_DATE_PATTERNS = (
    (re.compile(_YEAR), 200),
    (re.compile(rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}"), 200 * 366),
    (re.compile(rf"{_DAY}([-/._]?){_MONTH}\1(?:{_YEAR}|[0-9]{{2}})"), 200 * 366),
    (re.compile(rf"{_MONTH}([-/._]?){_DAY}\1(?:{_YEAR}|[0-9]{{2}})"), 200 * 366),
)
# Longer walks are scored as multiple segments, and longer repeat units as non-repeating text.
_LONGEST_WALK, _LONGEST_UNIT = 32, 24
# Per-segment overhead: the attacker must also guess which of the five patterns comes next.
SEGMENT_BITS = log2(5)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Return log2 of the estimated number of guesses for ``value``, or 0 if it is empty."""
    return sum(
        SEGMENT_BITS + segment.bits for segment in find_min_cost_segments(value, ranks)
    )


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation, given the rank of each lowercase dictionary word."""
    bits_per_char = brute_force_bits(value)
    min_cost = [0.0] + [inf] * len(value)
    backpointers = {}
    # Lowest-cost start position for a brute-force span that extends to the current character.
    span_start = 0
    for start, matches in enumerate(iter_patterns_by_start(value, ranks)):
        if (
            min_cost[start]
            < min_cost[span_start] + (start - span_start) * bits_per_char
        ):
            span_start = start
        brute_force = Segment(
            "brute_force",
            span_start,
            start + 1,
            (start + 1 - span_start) * bits_per_char,
        )
        for segment in (*matches, brute_force):
            candidate_cost = min_cost[segment.start] + SEGMENT_BITS + segment.bits
            if candidate_cost < min_cost[segment.end]:
                min_cost[segment.end], backpointers[segment.end] = (
                    candidate_cost,
                    segment,
                )

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return segments[::-1]


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    chars = set(value)
    charset_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if chars.intersection(alphabet)
    )
    return log2(
        max(2, charset_size + _NUM_SYMBOLS * bool(chars.difference(*_ALPHABETS)))
    )


def iter_patterns_by_start(
    value: str, ranks: Mapping[str, int]
) -> Iterator[list[Segment]]:
    """Yield the word, date, walk and repeat matches that start at each position, in order."""
    lowercase = value.translate(_LOWER_CASE)
    variants = {lowercase, lowercase.translate(LEET_SUBSTITUTIONS)}
    run_ends = dict.fromkeys(range(1, _LONGEST_UNIT + 1), 0)
    for start in range(len(value)):
        dates = (
            Segment("date", start, match.end(), log2(guesses))
            for pattern, guesses in _DATE_PATTERNS
            if (match := pattern.match(value, start))
        )
        words = _match_words(value, start, variants, ranks)
        yield [
            *words,
            *dates,
            *_match_walks(value, start),
            *_match_repeats(value, start, run_ends),
        ]


def _match_words(
    value: str, start: int, variants: set[str], ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield dictionary matches, scored as log2(rank) plus one bit per capital or leet substitution.

    An all-uppercase word adds only one bit for capitalization.
    """
    for variant in variants:
        for end in range(
            start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
        ):
            if rank := ranks.get(word := variant[start:end]):
                token = value[start:end]
                normalized = token.lower() if token.isupper() else token
                variation_bits = token.isupper() + sum(
                    a != b for a, b in zip(normalized, word)
                )
                yield Segment("word", start, end, log2(rank) + variation_bits)


def _match_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield keyboard and alphabet walks, scored by first key, turns, shift changes and length."""
    bits, direction = log2(len(_KEY_POSITIONS)), None
    for pos in range(start + 1, min(start + _LONGEST_WALK, len(value))):
        prev_key, key = value[pos - 1], value[pos]
        offset = _get_key_offset(prev_key, key)
        if offset is None:
            return
        bits += (offset != direction) * log2(2 * len(_NEIGHBOUR_OFFSETS))
        bits += (prev_key in _SHIFTED_KEYS) != (key in _SHIFTED_KEYS)
        direction = offset
        if pos - start >= 2:
            yield Segment("walk", start, pos + 1, bits + log2(pos - start))


def _get_key_offset(prev_key: str, key: str) -> tuple[int, int] | None:
    if prev_key not in _KEY_POSITIONS or key not in _KEY_POSITIONS:
        return None
    offset = (
        _KEY_POSITIONS[key][0] - _KEY_POSITIONS[prev_key][0],
        _KEY_POSITIONS[key][1] - _KEY_POSITIONS[prev_key][1],
    )
    alphabet_offset = ord(key) - ord(prev_key)
    if key.isalpha() and abs(alphabet_offset) == 1:
        return 0, alphabet_offset
    return offset if offset in _NEIGHBOUR_OFFSETS else None


def _match_repeats(
    value: str, start: int, run_ends: dict[int, int]
) -> Iterator[Segment]:
    """Yield repeats of the characters just before ``start``, scored by the repeated span's length.

    ``run_ends`` caches the end of the current run for each unit length and is updated in place.
    """
    for unit_length in range(1, min(start, _LONGEST_UNIT) + 1):
        if value[start] == value[start - unit_length]:
            end = max(start, run_ends[unit_length])
            while end < len(value) and value[end] == value[end - unit_length]:
                end += 1
            run_ends[unit_length] = end
            if end - start >= max(unit_length, 2):
                yield Segment("repeat", start, end, 1 + log2(end - start))
