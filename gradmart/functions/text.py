"""Number parsing, tokenization and name normalization for string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradmart.schemas import UNKNOWN_NAME

_NON_DECIMAL_PATTERN = "[^0-9eE.+ -]"


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite number in decimal notation, returning null if it is invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``Infinity``, ``12d`` and hexadecimal.
    """
    number = text.try_cast("double")
    return F.when(
        (F.abs(number) < float("inf")) & ~text.rlike(_NON_DECIMAL_PATTERN), number
    )


def normalize_words(text: Column | str, digits: bool = False) -> Column:
    """Extract tokens of Unicode letters (and optionally digits), lowercase them and join them with single spaces."""
    pattern = r"[\p{L}\p{Nd}]+" if digits else r"\p{L}+"
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), " "))


def words(text: Column | str, digits: bool = False) -> Column:
    """Return the tokens from ``normalize_words`` as an array."""
    return F.array_remove(F.split(normalize_words(text, digits), " "), "")


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, trim surrounding spaces and collapse repeated spaces."""
    lowercased = F.translate(
        F.trim(name), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_replace(lowercased, " {2,}", " ")


def company_or_null() -> Column:
    """Return a posting's company, or null if the search service did not provide one."""
    return F.when(F.col("company") != UNKNOWN_NAME, F.col("company"))
