"""Detect and redact credentials in text.

Matches of three fixed formats are always reported as secrets. Any other value in a credential context, such as
after ``pwd:``, in a URL or after ``Bearer``, is segmented into the patterns of ``guess_cost``. If its minimum-cost
segmentation contains only plain words or masks, it is treated as prose or a template and ignored. The remaining
values are classified as ``strong`` or ``weak`` by guessing cost; a weak credential is still a leak.
"""

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import let
from linemill.llm.guess_cost import Segment, min_cost_segmentation, guess_bits
from linemill.llm.tasks import apply_text_udf

REDACTED = "[REDACTED]"
STRONG_BITS = 40.0
# A letters-only value may be an out-of-vocabulary word, unless its guessing cost exceeds that of any common word.
LETTERS_ONLY_BITS = 90.0
MIN_VALUE_LENGTH = 4

_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGNMENT = (
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
# Maps each kind to (regex, minimum secret length). Group 1 captures the secret.
FIXED_FORMAT_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, _FLAGS), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
SECRET_KINDS = (*FIXED_FORMAT_PATTERNS, "strong", "weak")

_NAME = r"(?:pass(?:word|wd|phrase|wort)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[_-]?key)"
_VALUE = r"""(?:"([^"\n]*+)"|'([^'\n]*+)'|([^\s"',;]++))"""
CONTEXT_PATTERNS = (
    re.compile(rf"""{_NAME}["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE}""", _FLAGS),
    re.compile(rf"(?:--{_NAME}|pass(?:word|phrase) is|\bbearer) ++{_VALUE}", _FLAGS),
    re.compile(r"://[^\s:/@]*+:([^\s/@]++)@"),
)
# Variables, function calls and template placeholders reference a secret without containing it.
PLACEHOLDER_PATTERN = re.compile(
    r"[<\[{]|\$[{(]|%[(s]|\$[A-Za-z_]++\Z|[A-Za-z_.]++[(\[]|[A-Za-z_]++(?:\.[A-Za-z_]++)++\Z"
)
# Every secret match above either contains one of these keywords when lowercased, or is hexadecimal.
SECRET_KEYWORDS = (
    "pass",
    "pwd",
    "secret",
    "token",
    "credential",
    "key",
    "bearer",
    "akia",
    "://",
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, guess_bits: double, pattern: string, match_start: int>>"


class Span(NamedTuple):
    """A detected secret: its code point offsets (end exclusive), guessing cost and segment kinds joined by ``+``.

    ``match_start`` is the start of the full match: the key name for ``assign``, and ``start`` for other kinds.
    """

    kind: str
    start: int
    end: int
    guess_bits: float
    pattern: str
    match_start: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the ``Span`` values found in each full text, sorted by start and then ``SECRET_KINDS`` order.

    Null and empty texts have no spans. Rows are scanned independently without a shuffle, so duplicates are
    preserved. Only texts that pass a JVM-side prefilter are sent to Python.
    """
    return docs.withColumn(
        "secrets", apply_text_udf(find_secrets, SPANS_TYPE, _prefilter_text())
    )


def redact_secrets(docs: DataFrame, marker: str = REDACTED) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlapping spans. No rows are dropped.

    Texts without secrets, including nulls, are left unchanged.
    """

    def redact(text: str) -> str | None:
        parts, offset = [], 0
        for span in find_secrets(text):
            if not parts or span.start > offset:
                parts += [text[offset : span.start], marker]
            offset = max(offset, span.end)
        return "".join([*parts, text[offset:]]) if parts else None

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(redact, "string", _prefilter_text()), "text")
    )


def find_secrets(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each fixed format, plus any credentials they do not cover."""
    spans, covered = [], bytearray(len(text))

    def add_span(
        kind: str, start: int, end: int, segments: list[Segment], match_start: int
    ) -> None:
        pattern = "+".join(segment.kind for segment in segments)
        spans.append(Span(kind, start, end, guess_bits(segments), pattern, match_start))
        covered[start:end] = b"\1" * (end - start)

    for kind, (regex, min_length) in FIXED_FORMAT_PATTERNS.items():
        for match in regex.finditer(text):
            if len(match[1]) >= min_length:
                add_span(
                    kind, *match.span(1), min_cost_segmentation(match[1]), match.start()
                )
    for start, end in _find_context_value_spans(text):
        if 0 in covered[start:end]:
            segments = min_cost_segmentation(text[start:end])
            if _is_credential(text[start:end], segments):
                add_span(
                    "strong" if guess_bits(segments) >= STRONG_BITS else "weak",
                    start,
                    end,
                    segments,
                    start,
                )
    return sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))


def _find_context_value_spans(text: str) -> Iterator[tuple[int, int]]:
    for regex in CONTEXT_PATTERNS:
        for match in regex.finditer(text):
            start, end = match.span(match.lastindex)
            if end == match.end():
                # An unquoted value may include trailing sentence punctuation.
                end = start + len(text[start:end].rstrip(".:)"))
            if end - start >= MIN_VALUE_LENGTH and not PLACEHOLDER_PATTERN.match(
                text[start:end]
            ):
                yield start, end


def _is_credential(value: str, segments: list[Segment]) -> bool:
    """Return whether the value looks like a credential, ignoring plain words, separators and masks like ``****``."""
    candidates = [
        segment
        for segment in segments
        if segment.kind != "plain"
        and any(map(str.isalnum, value[segment.start : segment.end].strip("xX*-_. ")))
    ]
    if not candidates:
        return False
    if not all(character.isalpha() or character in " _-" for character in value):
        return True
    n_pattern_chars = sum(
        segment.end - segment.start for segment in candidates if segment.kind != "brute"
    )
    return (
        n_pattern_chars >= 0.8 * sum(map(str.isalpha, value))
        or guess_bits(candidates) >= LETTERS_ONLY_BITS
    )


def _prefilter_text() -> Column:
    has_keyword = let(
        F.lower("text"),
        lambda lowered: reduce(or_, [lowered.contains(kw) for kw in SECRET_KEYWORDS]),
    )
    return F.when(has_keyword | F.col("text").rlike("[0-9a-f]{24}"), F.col("text"))
