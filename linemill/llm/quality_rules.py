"""Rule-based quality filtering, with threshold rules compiled into a single projection of built-in functions.

The default thresholds follow Rae et al., "Scaling language models" (2021), relaxed where they would reject valid
short or non-English texts. No shuffle, join or Python UDF is needed.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import let
from linemill.llm.corpus import text_or_empty

REPEAT_WINDOW = 5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*+[-*•‣◦·]\s"
ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*+\z"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and a in that have it for not on with as is was are by this from at or
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de et un une du en que qui dans pour pas sur au est par avec
    el los las y del se por con no una su para es al lo
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_stop_words",
    "n_letterless_words",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A rule requiring ``count``, or the ratio ``count / per``, to be between ``least`` and ``most`` inclusive.

    It applies only to texts with at least ``from_words`` words, since ratios are unreliable on short texts.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per} - {*COUNT_COLUMNS, None}:
            raise ValueError(
                f"Rule {self.name} names {unknown}, but the counts are {COUNT_COLUMNS}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a struct of counts violates the rule. Integer arithmetic keeps the bounds exact."""

        def compare_to_bound(bound: float) -> Column:
            ratio = Fraction(str(bound))
            return (
                counts[self.count] * ratio.denominator
                - (counts[self.per] if self.per else 1) * ratio.numerator
            )

        too_low = (
            F.lit(False) if self.least is None else compare_to_bound(self.least) < 0
        )
        too_high = (
            F.lit(False) if self.most is None else compare_to_bound(self.most) > 0
        )
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.04, from_words=50),
    Rule(
        "letterless_words", "n_letterless_words", per="n_words", most=0.2, from_words=50
    ),
    Rule("shouting", "n_capitals", per="word_chars", most=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.3, from_words=50),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` of each full text, ``failed_rules`` in rule order, and ``kept`` (true if none fail).

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. ``n_dup_lines`` counts
    lines equal to an earlier line. ``n_repeat_words`` counts words inside any five-word window that occurs more than
    once, including its first occurrence. Null text is treated as empty, so all its counts are 0. Rows are evaluated
    independently, so duplicates are preserved. ``stop_words`` must be lowercase and should cover the corpus languages.
    """

    def evaluate_rules(counts: Column) -> Column:
        names = F.array(
            *[F.when(rule.is_broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        return F.struct(counts.alias("counts"), F.array_compact(names).alias("failed"))

    result = F.col("failed_rules")
    return docs.withColumn(
        "failed_rules", let(text_counts(text_or_empty(), stop_words), evaluate_rules)
    ).withColumns(
        {name: result["counts"][name] for name in COUNT_COLUMNS}
        | {"failed_rules": result["failed"], "kept": F.size(result["failed"]) == 0}
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for a non-null text, in O(n log n) for n words."""

    def is_stop_word(word: Column) -> Column:
        return (F.length(word) <= max(map(len, stop_words), default=0)) & F.lower(
            word
        ).isin(sorted(stop_words))

    def ends_in_ellipsis(line: Column) -> Column:
        return (line.contains("...") | line.contains("…")) & line.rlike(
            ELLIPSIS_LINE_PATTERN
        )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_stop_words": F.size(F.filter(words, is_stop_word)),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_in_ellipsis)),
        }
        return F.struct(
            *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS]
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words inside any window that occurs more than once. The text must have at least two windows.

    Windows are compared by 64-bit hash. A collision occurs in about one in ten million texts of a million words each.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def hash_windows(hashes: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *[hashes[start + n] for n in range(REPEAT_WINDOW)]
            ),
        )

    def count_repeats(windows: Column) -> Column:
        sorted_windows = F.sort_array(
            F.arrays_zip(windows.alias("window"), starts.alias("start"))
        )
        n_covered = let(let(sorted_windows, _find_repeat_offsets), _count_covered_words)
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_covered
        ).otherwise(0)

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows),
        count_repeats,
    )


def _find_repeat_offsets(in_order: Column) -> Column:
    """Return the ascending start offsets of duplicate windows, given an array of windows sorted by hash."""

    def is_repeated(entry: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get(in_order, index + step)["window"] for step in (-1, 1)
        )
        return entry["window"].eqNullSafe(prev_hash) | entry["window"].eqNullSafe(
            next_hash
        )

    return F.sort_array(F.filter(in_order, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of windows with ascending ``starts``, clipping each window at the next start."""
    next_starts = F.slice(starts, 2, F.size(starts))
    lengths = F.zip_with(
        starts,
        next_starts,
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, n_words: acc + n_words)
