"""Map street spellings to canonical names. Matching runs on distinct names rather than individual listings."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from flatworth.frames import union_all
from flatworth.functions.conditions import filled
from flatworth.operators.near_names import explode_deletion_variants
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import Measured, checkpoint_frame, pin
from flatworth.schemas import NAME_COLUMNS

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Common street type abbreviations, lowercased and without the trailing period.
ABBREVIATIONS = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "emb": "embankment",
    "ln": "lane",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "б-р": "бульвар",
    "наб": "набережная",
    "пер": "переулок",
    "пл": "площадь",
    "пр-д": "проезд",
    "пр-т": "проспект",
    "ул": "улица",
}
# Words for "town" that producers add to names. They never distinguish one street from another.
STOP_WORDS = ("town", "г")

# Any given typo is rare. A spelling whose count exceeds a fixed allowance plus this share of its match's count is a real street.
_CHANCE_TYPOS = 3
_TYPO_SHARE = 0.005


def unify_streets(
    listings: DataFrame, known_streets: DataFrame, min_ratio: int = 10
) -> DataFrame:
    """Map each city's street spellings to a canonical ``unified_street`` and record the matching ``rule``.

    * ``same``: the spelling is already the canonical name.
    * ``form``: it differs in case, spacing, punctuation, Unicode form or an abbreviation.
    * ``note``: it has trailing text after a comma, and the prefix is a more frequent street.
    * ``typo``: it is rare, and one edit or transposition away from a street that is at least ``min_ratio`` times
      as frequent and appears in the same city or in ``known_streets``.

    ``known_streets`` is a reference table with ``name`` and ``weight`` columns. Its streets are never classified
    as notes or typos, and their most frequent spelling is preferred as the canonical name.
    """
    address_counts = checkpoint_frame(
        listings.where(filled(NAME_COLUMNS))
        .groupBy(*NAME_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
    spellings = _strip_trailing_notes(
        checkpoint_frame(_aggregate_spellings(address_counts, known_streets))
    )
    streets = pin(
        _with_likely_typos(_aggregate_streets(spellings.frame, min_ratio), min_ratio)
    )

    keyed_addresses = checkpoint_frame(
        join_lookup(
            address_counts,
            spellings.view(spellings.frame.drop("n_rows", "n_known")),
            ["street"],
        )
    )
    candidates = join_lookup(keyed_addresses, streets, ["key"]).withColumn(
        "key", coalesce("meant.key", "key")
    )
    city_street_keys = keyed_addresses.select(
        "city", "key", lit(True).alias("city_has_it")
    ).distinct()
    is_typo = isnotnull("meant") & (col("meant.is_known") | isnotnull("city_has_it"))
    rule = (
        when(is_typo, "typo")
        .when(col("street") == col("name"), "same")
        .when(col("has_note"), "note")
    )
    return candidates.join(city_street_keys, ["city", "key"], "left").select(
        *NAME_COLUMNS,
        "n_rows",
        when(is_typo, col("meant.name")).otherwise(col("name")).alias("unified_street"),
        rule.otherwise("form").alias("rule"),
    )


def _normalize_words(names: pa.Array) -> pa.Array:
    """Normalize Unicode form and case, expand abbreviations, drop stop words, and keep only letters, digits and commas."""
    text = pc.utf8_lower(pc.utf8_normalize(names, "NFKD"))
    text = pc.replace_substring_regex(text, r"[^\pL\pM\pN,-]+", " ")
    for token, replacement in {
        **ABBREVIATIONS,
        **dict.fromkeys(STOP_WORDS, ""),
    }.items():
        text = pc.replace_substring_regex(
            text, f"(^|[ ,]){token}([ ,]|$)", rf"\1{replacement}\2"
        )
    return pc.replace_substring_regex(text, r"[^\pL\pN,]+", "")


def _aggregate_spellings(
    address_counts: DataFrame, known_streets: DataFrame
) -> DataFrame:
    """Return each distinct ``street`` with its counts, normalized comma-separated ``parts`` and concatenated ``key``."""
    known_counts = known_streets.select(
        col("name").alias("street"), col("weight").alias("n_known")
    )
    return (
        union_all([address_counts, known_counts])
        .groupBy("street")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_known").alias("n_known"))
        .fillna(0)
        .withColumn(
            "parts", split(arrow_udf(_normalize_words, "string")("street"), ",")
        )
        .withColumn("key", coalesce(nullif(array_join("parts", ""), lit("")), "street"))
    )


def _strip_trailing_notes(spellings: DataFrame) -> Measured:
    """Truncate each unknown key to its most frequent comma-delimited prefix, if that prefix is a more frequent key."""
    key = col("key")
    prefix = col("lead")
    n_parts = col("n_parts")
    key_counts = spellings.groupBy(key.alias("lead")).agg(
        F.sum("n_rows").alias("n_lead"), _is_known()
    )
    prefixes = spellings.withColumn(
        "n_parts", explode(sequence(lit(1), size("parts")))
    ).withColumn(
        "lead",
        when(
            n_parts < size("parts"), array_join(F.slice("parts", 1, n_parts), "")
        ).otherwise(key),
    )
    sort_key = struct(
        col("is_known") & (prefix == key), "n_lead", "is_known", -n_parts, prefix
    )
    best_prefixes = (
        join_lookup(prefixes, pin(key_counts), ["lead"])
        .where(isnotnull("n_lead"))
        .groupBy("street", "n_rows", "n_known", "key")
        .agg(F.max(sort_key)["lead"].alias("lead"))
    )
    return pin(
        best_prefixes.select(
            "street",
            "n_rows",
            "n_known",
            prefix.alias("key"),
            (prefix != key).alias("has_note"),
        )
    )


def _aggregate_streets(spellings: DataFrame, min_ratio: int) -> Measured:
    """Return one row per key, with its listing count as ``n`` and its most frequent spelling as ``name``."""
    sort_key = struct(
        "has_note", -(col("n_rows") + col("n_known")), length("street"), "street"
    )
    canonical_name = F.min(sort_key)["street"].alias("name")
    streets = spellings.groupBy("key").agg(
        F.sum("n_rows").alias("n"), _is_known(), canonical_name
    )
    return pin(
        streets, longest_common=F.max(when(col("n") >= min_ratio, length("key")))
    )


def _with_likely_typos(streets: Measured, min_ratio: int) -> DataFrame:
    """Return each ``key`` and ``name`` with its candidate correction, if any, in ``meant``.

    A candidate must be much more frequent, have the same digits, and differ by one edit or one moved letter.
    """
    eligible_streets = streets.frame.where(
        length("key") <= (streets.totals["longest_common"] or 0) + 1
    )
    match_columns = {
        "digits": regexp_replace("key", "[^0-9]", ""),
        "letters": xxhash64(sort_array(split("key", ""))),
    }
    variants = explode_deletion_variants(
        eligible_streets.withColumns(match_columns), "key", 1
    )
    frequent_variants = variants.where(col("n") >= min_ratio).select(
        "variant",
        "digits",
        struct("n", "key", "name", "is_known", "letters").alias("meant"),
    )
    is_anagram = col("letters") == col("meant.letters")
    corrections = (
        variants.where(~col("is_known"))
        .join(frequent_variants, ["variant", "digits"])
        .where(
            col("n")
            <= least(
                col("meant.n") / min_ratio, col("meant.n") * _TYPO_SHARE + _CHANCE_TYPOS
            )
        )
        .where(is_anagram | (levenshtein("key", "meant.key", 1) == 1))
        .groupBy("key")
        .agg(F.max("meant").alias("meant"))
    )
    return streets.frame.select("key", "name").join(corrections, "key", "left")


def _is_known() -> Column:
    return (F.sum("n_known") > 0).alias("is_known")
