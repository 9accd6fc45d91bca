"""Password strength estimation by minimum-cost segmentation into patterns that an attacker would try.

Based on Wheeler, "zxcvbn: low-budget password strength estimation" (2016). Costs are in bits (the base-2 logarithm
of the number of guesses), so the cost of a segmentation is the sum over its segments.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Top passwords from published breach lists, most common first.
COMMON_PASSWORDS = """
    dragon monkey letmein football baseball iloveyou admin welcome master shadow sunshine princess superman batman
    trustno hunter michael jennifer jordan harley ranger buster soccer hockey killer george charlie andrew michelle
    jessica pepper daniel thomas robert ashley nicole matthew joshua starwars computer freedom whatever cheese summer
    winter spring autumn ginger maggie tigger cookie orange banana purple silver golden flower hello love root guest
    correct horse battery staple tiger mustang diamond secure
""".split()
# Words that commonly follow "password:" in prose, code and templates, and so do not indicate a credential.
PLAIN_WORDS = """
    the a an is be to of in on for and or not no yes your my our this that here it see use same as new old none null
    nil true false empty blank unknown undefined required optional missing invalid incorrect wrong expired valid weak
    strong hidden redacted removed masked omitted encrypted hashed stored saved sent used needed provided generated
    changed protected available important password passwd pass passphrase secret token key api access auth client user
    name username login credential credentials value string str text field example sample dummy placeholder default
    test todo fixme change me replace insert enter put goes please reset forgot forgotten confirm must should minimum
    characters authentication authorization bearer basic foo bar baz
""".split()
# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Maps uppercase letters and leetspeak substitutions to lowercase letters.
LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ" "@4310$57!", "abcdefghijklmnopqrstuvwxyz" "aaeiossti"
)

# Per-segment penalty, since an attacker must also guess which kind of segment comes next.
BITS_PER_SEGMENT = 2.0
N_YEARS = 200
N_NEIGHBOUR_KEYS = 6

_DAY = r"(?:[12][0-9]|3[01]|0[1-9])"
_MONTH = r"(?:1[0-2]|0[1-9])"
_YEAR = r"(?:19|20)?[0-9]{2}"
DATE_PATTERNS = (
    (re.compile(r"(?=((?:19|20)[0-9]{2}))"), N_YEARS),
    (re.compile(rf"(?=({_YEAR}([-/._]?){_MONTH}\2{_DAY}))"), 366 * N_YEARS),
    (re.compile(rf"(?=({_DAY}([-/._]?){_MONTH}\2{_YEAR}))"), 366 * N_YEARS),
    (re.compile(rf"(?=({_MONTH}([-/._]?){_DAY}\2{_YEAR}))"), 366 * N_YEARS),
)
REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1++", re.DOTALL)

_WORD_RANKS = {word: ("plain", rank) for rank, word in enumerate(PLAIN_WORDS, 1)}
_WORD_RANKS |= {word: ("word", rank) for rank, word in enumerate(COMMON_PASSWORDS, 1)}
_WORD_PREFIXES = {word[:end] for word in _WORD_RANKS for end in range(1, len(word) + 1)}
_KEY_POSITIONS = {
    key: (row_idx, 2 * col_idx + row_idx)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row_idx, row in enumerate(layout)
    for col_idx, key in enumerate(row)
}


class Segment(NamedTuple):
    """A span ``value[start:end]`` and its cost, of kind ``word``, ``plain``, ``date``, ``repeat``, ``walk`` or ``brute``."""

    kind: str
    start: int
    end: int
    bits: float


def guess_bits(segments: list[Segment]) -> float:
    """Return the total cost of a segmentation in bits, including the per-segment penalty."""
    return sum((segment.bits + BITS_PER_SEGMENT for segment in segments), 0.0)


def min_cost_segmentation(value: str) -> list[Segment]:
    """Find the minimum-cost segmentation of the value by dynamic programming, in time linear in its length.

    ``best[end]`` holds the minimum cost of the first ``end`` characters and the last segment used. That segment is
    either a pattern match ending there or a brute-force span. Only the cheapest open span needs to be extended.
    """
    matches_by_end = defaultdict(list)
    for match in find_patterns(value):
        matches_by_end[match.end].append(match)

    best: list[tuple[float, Segment | None]] = [(0.0, None)]
    brute_span = Segment("brute", 0, 0, 0.0)
    for start, char in enumerate(value):
        if best[start][0] < best[brute_span.start][0] + brute_span.bits:
            brute_span = Segment("brute", start, start, 0.0)
        brute_span = Segment(
            "brute",
            brute_span.start,
            start + 1,
            brute_span.bits + brute_force_bits(char),
        )
        best.append(
            min(
                (best[segment.start][0] + guess_bits([segment]), segment)
                for segment in [brute_span, *matches_by_end[start + 1]]
            )
        )

    segments, end = [], len(value)
    while end:
        segments.append(best[end][1])
        end = segments[-1].start
    return segments[::-1]


def brute_force_bits(char: str) -> float:
    """Return the cost of brute-forcing one character: 10 digits, 52 letters, 33 symbols or 4096 non-ASCII values."""
    if not char.isascii():
        return 12.0
    return math.log2(10 if char.isdigit() else 52 if char.isalpha() else 33)


def find_patterns(value: str) -> Iterator[Segment]:
    """Yield all dictionary words, dates, repeats and keyboard walks in the value. Matches may overlap."""
    yield from _match_dictionary_words(value)
    yield from _match_keyboard_walks(value)
    for pattern, n_guesses in DATE_PATTERNS:
        yield from (
            Segment("date", *date_match.span(1), math.log2(n_guesses))
            for date_match in pattern.finditer(value)
        )
    for repeat_match in REPEAT_PATTERN.finditer(value):
        unit_bits = (
            guess_bits(min_cost_segmentation(repeat_match[1])) - BITS_PER_SEGMENT
        )
        yield Segment(
            "repeat",
            *repeat_match.span(),
            unit_bits + math.log2(len(repeat_match[0]) / len(repeat_match[1])),
        )


def _match_dictionary_words(value: str) -> Iterator[Segment]:
    """Yield dictionary matches, costing log2(rank) plus one bit per changed character, or one bit for all caps."""
    normalized = value.translate(LEET_TRANSLATION)
    for start in range(len(value)):
        end = start + 1
        while end <= len(value) and (word := normalized[start:end]) in _WORD_PREFIXES:
            if word in _WORD_RANKS:
                (kind, rank), raw_token = _WORD_RANKS[word], value[start:end]
                n_changes = (
                    1
                    if raw_token == word.upper()
                    else sum(map(str.__ne__, raw_token, word))
                )
                # Leetspeak such as "p@ssw0rd" does not occur in prose, so treat it as a password word.
                yield Segment(
                    kind if raw_token.isalpha() else "word",
                    start,
                    end,
                    math.log2(rank) + n_changes,
                )
            end += 1


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by start key, length and each turn's position and direction."""
    start, n_turns, direction = 0, 0, None
    for end in range(2, len(value) + 1):
        prev_pos = _KEY_POSITIONS.get(value[end - 2])
        curr_pos = _KEY_POSITIONS.get(value[end - 1])
        step = (
            (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
            if prev_pos and curr_pos
            else (0, 0)
        )
        if tuple(map(abs, step)) not in ((0, 2), (1, 1)):
            start, n_turns, direction = end - 1, 0, None
            continue
        n_turns = n_turns + (step != direction)
        direction = step
        if (length := end - start) >= 3:
            bits = math.log2(len(_KEY_POSITIONS)) + n_turns * math.log2(
                N_NEIGHBOUR_KEYS * length
            )
            yield Segment("walk", start, end, bits)
