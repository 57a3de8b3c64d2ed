"""Text quality counts and ratios, computed with built-in Spark expressions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
BASE_FAILED_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)

# Each ratio is between 0 and 1; higher values indicate lower quality.
RATIO_EXPRESSIONS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def compute_text_counts(text: Column) -> Column:
    """Return a generator expression that produces one row of counts for a non-null text.

    - `n_words`: words split on ASCII whitespace; `word_chars`: their total length in code points.
    - `n_symbols`, `n_non_letters` and `n_capitals`: characters of each class within words.
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text.
    """

    def build_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        chars = parsed["letters"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(chars),
            "n_symbols": _count_matching_chars(chars, SYMBOL_PATTERN),
            "n_non_letters": _count_matching_chars(chars, r"\P{L}"),
            "n_capitals": _count_matching_chars(chars, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def parse_text(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        chars = F.concat_ws("", words)
        return F.struct(
            words.alias("words"), lines.alias("lines"), chars.alias("letters")
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.inline(F.array(_let(_let(words, parse_text), build_counts)))


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(position: Column) -> Column:
        trigram_text = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(3))
        )
        return F.struct(trigram_text.alias("words"), position.alias("place"))

    def find_duplicate_positions(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(trigrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (trigram["words"] == prev_text) | (trigram["words"] == next_text)

        return F.filter(trigrams, is_duplicate)["place"]

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    covered = F.transform(
        _let(trigrams, find_duplicate_positions),
        lambda start: F.array(start, start + 1, start + 2),
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`; Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), body)[0]
