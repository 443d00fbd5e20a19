"""Text statistics as built-in Spark expressions. All are computed per row, so no shuffle is needed."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flatworth.frames import alias_columns
from flatworth.llm.texts import WORD_PATTERN

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
_START_BITS = 31


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row regardless of how Catalyst inlines the expression."""
    return transform(array(value), lambda bound: func(bound))[0]


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for an empty text. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the
    words in any trigram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column, char_counts: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": char_counts["all"],
            "n_symbols": char_counts["symbols"],
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_letters": char_counts["all"] - char_counts["non_letters"],
            "n_capitals": char_counts["capitals"],
        }
        return struct(
            *alias_columns(
                {name: value.cast("bigint") for name, value in counts.items()}
            )
        )

    def compute_statistics(words: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        class_counts = bind(concat_ws("", words), _count_character_classes)
        return bind(
            non_blank_lines,
            lambda lines: bind(
                class_counts,
                lambda char_counts: build_counts(words, lines, char_counts),
            ),
        )

    return bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_statistics)


def _count_character_classes(joined_words: Column) -> Column:
    """Count characters by class. With whitespace removed, letters form long runs, so there are few regex matches."""

    def build_counts(non_letters: Column) -> Column:
        counts = {
            "all": length(joined_words),
            "non_letters": length(non_letters),
            "symbols": _count_characters(non_letters, _SYMBOLS),
            "capitals": _count_characters(joined_words, r"\p{Lu}"),
        }
        return struct(*alias_columns(counts))

    return bind(regexp_replace(joined_words, r"\p{L}++", ""), build_counts)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]++", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Only n-grams with matching hashes are built as strings and compared exactly."""

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS) + start

    def to_phrase_struct(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    packed_hashes = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _values_with_duplicate_keys(
        packed_hashes, lambda packed: shiftright(packed, _START_BITS)
    )
    starts = _values_with_duplicate_keys(
        transform(candidates, to_phrase_struct), lambda ngram: ngram["phrase"]
    )["start"]
    positions = flatten(
        transform(starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1))
    )
    return size(array_distinct(positions))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values with a duplicate leading ``key``. Sorting makes them adjacent, so the cost is near linear."""

    def filter_to_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return bind(sort_array(values), filter_to_duplicates)
