"""Normalize and tokenize text so that spelling variants can be compared."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from puzzleshelf.functions import ColumnLike
from puzzleshelf.functions.cells import null_to_blank


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, lower is equivalent to translate and many times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def normalize_nfc(text: ColumnLike) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    normalizer = lit("com.ibm.icu.text.Normalizer")
    compatibility_form = lit(False)
    normalized = reflect(normalizer, lit("compose"), text, compatibility_form)
    return when(isnotnull(text), normalized)


def spelling_key(text: ColumnLike) -> Column:
    """Build a match key that ignores case, extra spaces and how accents are encoded."""
    return regexp_replace(trim(lower(normalize_nfc(text))), " +", " ")


def words(text: ColumnLike) -> Column:
    """Tokenize the full text into distinct lowercase words. Null yields an empty array."""
    lowercased = lower(null_to_blank(text))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
