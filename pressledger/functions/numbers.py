"""Lenient and strict number parsing for text cells.

Amounts are summed as ``decimal(18,4)`` so that a job whose credits cancel its
charges totals exactly zero (a double sum can leave rounding residue).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressledger.functions.text import col_of, strip

AMOUNT_TYPE = "decimal(18,4)"

# Optional sign, digits with an optional fraction (or a bare fraction).
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# The same, optionally followed by an exponent.
DECIMAL_OR_SCIENTIFIC = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def is_plain_decimal(c: Column | str) -> Column:
    """True when the stripped text is a plain signed decimal number."""
    return F.coalesce(strip(c).rlike(PLAIN_DECIMAL), F.lit(False))


def is_number(c: Column | str) -> Column:
    """True when the stripped text is a plain or scientific decimal number."""
    return F.coalesce(strip(c).rlike(DECIMAL_OR_SCIENTIFIC), F.lit(False))


def plain_amount(c: Column | str) -> Column:
    """Decimal amount for plain signed decimal text, else null.

    Thousands separators, currency signs and words are not numbers. A number too
    large for an amount fails the job rather than vanish from a total.
    """
    s = strip(c)
    too_large = F.raise_error(F.concat(F.lit("amount out of range: "), s)).cast(AMOUNT_TYPE)
    return F.when(s.rlike(PLAIN_DECIMAL), F.coalesce(s.try_cast(AMOUNT_TYPE), too_large))


def amount_or_zero(c: Column | str) -> Column:
    """Amount that counts junk and null as zero, for totals."""
    return F.coalesce(plain_amount(c), F.lit(0).cast(AMOUNT_TYPE))


def lenient_double(c: Column | str) -> Column:
    """Double for plain or scientific decimal text, else null (never zero-filled)."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_OR_SCIENTIFIC), s.try_cast("double"))


def lenient_whole(c: Column | str, column_name: str) -> Column:
    """Whole number as bigint; null, blank or non-numeric text gives null.

    ``3.0`` reads as 3. A number with a fractional part is an error in the
    data contract, so it fails the job, naming the column.
    """
    s = strip(c)
    # Fast path for the common spellings "42" and "42.0": no decimal arithmetic.
    simple = F.regexp_extract(s, r"^([+-]?\d{1,18})(\.0*)?$", 1)
    number = F.when(s.rlike(DECIMAL_OR_SCIENTIFIC), s.try_cast("decimal(38,10)"))
    return (
        F.when(simple != "", simple.cast("bigint"))
        .when(number.isNull(), F.lit(None).cast("bigint"))
        .when(
            number == F.floor(number),
            number.cast("decimal(38,0)").cast("bigint"),
        )
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"column {column_name} holds a fractional value: "), s)
            ).cast("bigint")
        )
    )


def whole_text(c: Column | str) -> Column:
    """Integer text of a whole number held as text or number (``12.0`` gives ``12``)."""
    c = col_of(c)
    number = c.cast("string").try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.cast("decimal(38,0)").cast("string"))
