"""Format-preserving pseudonymization of PII in text.

A pseudonym depends only on the key and the value, so it is consistent across documents and runs without a lookup
table or a shuffle. Distinct values never collide, and a value maps to itself only if there is no alternative.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from flatworth.errors import ConfigurationError
from flatworth.llm.arrays import numbers, to_struct_array
from flatworth.llm.feistel import KeyedPermutation
from flatworth.llm.private_formats import PII_FORMATS, UNSPACED_SCRIPTS
from flatworth.session import add_library_to_worker_path

# A match must not be adjacent to other letters or digits, except that a time may follow a date.
_START_BOUNDARY = rf"(?<![^\W_{UNSPACED_SCRIPTS}])"
_END_BOUNDARY = rf"(?:(?![^\W_{UNSPACED_SCRIPTS}])|(?=T[0-9]))"
_PII_PATTERN = re.compile(
    f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)}){_END_BOUNDARY}"
)
_COMPILED_FORMATS = [
    (kind, re.compile(f"(?:{pattern}){_END_BOUNDARY}"), replace)
    for kind, pattern, replace in PII_FORMATS
]
_PREFILTER_PATTERN = "[0-9@]"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_RESULT_TYPE = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_replaced`` and the pseudonyms' ``spans`` for each input row.

    Email addresses, phone, card, bank account and social security numbers, IP addresses, hexadecimal secrets and
    dates from 1900 to 2099 are replaced by valid values of the same type. Spans are zero-based code point offsets.
    With ``restore`` and the same key, the original values are recovered, though a date may gain leading zeros.

    Null and empty texts are unchanged and long texts are not truncated. Rows with null or duplicate ids are
    processed normally, extra columns are ignored, and empty input produces empty output.
    """
    pseudonymized = docs.select(
        "doc_id", _pseudonymize_column(docs, key, restore).alias("new")
    )
    return pseudonymized.select(
        "doc_id", "new.text", F.size("new.spans").alias("n_replaced"), "new.spans"
    )


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """Rewrite ``text`` as :func:`pseudonymize` does, preserving all other columns."""
    return docs.withColumn(
        "text", _pseudonymize_column(docs, key, restore=False)["text"]
    )


def _pseudonymize_column(docs: DataFrame, key: bytes, restore: bool) -> Column:
    if not key:
        raise ConfigurationError("pseudonyms need a key")
    add_library_to_worker_path(docs.sparkSession)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.fill_null(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), False
        )
        new_texts, spans = [], [[]] * len(texts)
        for row in np.flatnonzero(numbers(candidate_mask)):
            text, spans[row] = _pseudonymize_text(
                texts[row].as_py(), key, -1 if restore else 1
            )
            new_texts.append(text)
        merged = pc.replace_with_mask(
            texts, candidate_mask, pa.array(new_texts, texts.type)
        )
        return to_struct_array(text=merged, spans=pa.array(spans, _SPANS_ARROW_TYPE))

    return arrow_udf(pseudonymize_batch, _RESULT_TYPE)(
        make_valid_utf8(col("text").cast("string"))
    )


def _pseudonymize_text(
    text: str, key: bytes, steps: int
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    for kind, match, pseudonym in _iter_pii_matches(text, key, steps):
        parts += text[last_end : match.start()], pseudonym
        spans.append(
            (
                kind,
                match.start() + length_delta,
                match.start() + length_delta + len(pseudonym),
            )
        )
        last_end = match.end()
        length_delta = length_delta + len(pseudonym) - len(match.group())
    return "".join([*parts, text[last_end:]]), spans


def _iter_pii_matches(
    text: str, key: bytes, steps: int
) -> Iterator[tuple[str, re.Match, str]]:
    """Yield each value's kind, match and pseudonym. Scanning resumes inside invalid matches, which may contain PII."""

    def permute(kind: str, rank: int, size: int) -> int:
        return KeyedPermutation(key, kind, size).along_cycle(rank, steps)

    position = 0
    while candidate := _PII_PATTERN.search(text, position):
        position = candidate.start() + 1
        for kind, pattern, replace in _COMPILED_FORMATS:
            match = pattern.match(text, candidate.start())
            if pseudonym := match and replace(match.group(), partial(permute, kind)):
                yield kind, match, pseudonym
                position = match.end()
                break
