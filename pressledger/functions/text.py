"""Text cleaning and key normalisation as JVM-side Column expressions.

Partner extracts are hand-typed: keys carry padding (including tabs and
no-break spaces), mixed case, Unicode letters and spreadsheet artefacts such
as a trailing ``.0``. Each normaliser below is a distinct matching rule; they
are deliberately not merged, because each lookup list is matched by its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (tab, line breaks, no-break and wide
# spaces); Spark's default trim() removes only the ASCII space.
WHITESPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A spreadsheet float artefact on a whole number: "42.0", "42.00".
_TRAILING_ZERO_FRACTION = r"\.0+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (a character-set trim, no regex)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def fold(c: Column | str) -> Column:
    """Case-fold: sharp s to ``ss``, then upper and lower case.

    So ``Straße``, ``STRASSE`` and ``strasse`` compare equal, and a dotted
    capital ``İ`` folds to ``i`` with a combining dot, as Unicode case folding does.
    """
    return F.lower(F.upper(F.regexp_replace(col_of(c), "[ßẞ]", "ss")))


def blank_to_null(c: Column | str) -> Column:
    """Null for null or empty text."""
    c = col_of(c)
    return F.when(c != "", c)


def key_lower(c: Column | str) -> Column:
    """Publication-code key: stripped and lower-cased; blank gives null."""
    return blank_to_null(F.lower(strip(c)))


def key_fold(c: Column | str) -> Column:
    """Name and order key: stripped and case-folded; blank gives null."""
    return blank_to_null(fold(strip(c)))


def key_fold_numeric(c: Column | str) -> Column:
    """Account and period key: ``key_fold`` without a trailing ``.0``.

    Leading zeros stay (``042`` is not ``42``); null or blank gives null.
    """
    return blank_to_null(F.regexp_replace(fold(strip(c)), _TRAILING_ZERO_FRACTION, ""))


def key_strip(c: Column | str) -> Column:
    """Case-sensitive job key: stripped text; blank gives null."""
    return blank_to_null(strip(c))


def contains_folded(c: Column | str, needle: str) -> Column:
    """True when the text contains ``needle`` as a literal, ignoring case.

    Null text never contains anything.
    """
    folded_needle = needle.replace("ß", "ss").replace("ẞ", "ss").upper().lower()
    return F.coalesce(F.instr(fold(col_of(c)), folded_needle) > 0, F.lit(False))


def canonical_order_id(c: Column | str) -> Column:
    """Canonical form of a hand-typed order id.

    Commas are removed after stripping; a decimal or scientific number with a
    whole value prints as its integer digits (``1,200.0``, ``001200`` and
    ``1.2e3`` all give ``1200``); anything else is case-folded. Null or blank
    gives the empty string, which never matches or groups (see
    ``canonical_order_key``).
    """
    text = F.regexp_replace(strip(c), ",", "")
    # Fast path for plain digits with an optional ".0": no decimal arithmetic.
    digits = F.regexp_extract(text, r"^[+]?0*(\d{1,18})(\.0*)?$", 1)
    number = text.try_cast("decimal(38,10)")
    scientific = F.when(
        text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+$"), text.try_cast("double")
    )
    whole_decimal = F.when(number == F.floor(number), number.cast("decimal(38,0)").cast("string"))
    whole_scientific = F.when(
        (scientific == F.floor(scientific)) & (F.abs(scientific) < F.lit(1e38)),
        scientific.cast("decimal(38,0)").cast("string"),
    )
    numeric_text = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    canonical = (
        F.when(digits != "", digits.cast("bigint").cast("string"))
        .when(numeric_text & whole_decimal.isNotNull(), whole_decimal)
        .when(whole_scientific.isNotNull(), whole_scientific)
        .otherwise(fold(text))
    )
    return F.coalesce(canonical, F.lit(""))


def canonical_order_key(c: Column | str) -> Column:
    """``canonical_order_id`` with the empty id turned into null (never a key)."""
    return blank_to_null(canonical_order_id(c))


def normalize_flag(c: Column | str) -> Column:
    """Immigration flag: stripped and upper-cased; blank and ``NAN`` are null."""
    v = F.upper(strip(c))
    return F.when((v != "") & (v != "NAN"), v)


def to_yes_no(c: Column | str) -> Column:
    """``Y`` only for ``true`` or ``1`` (any case, padded); everything else ``N``.

    ``Y``, ``yes`` and null all give ``N``: the list's truth set is narrow.
    """
    return F.when(F.lower(strip(c)).isin("true", "1"), F.lit("Y")).otherwise(F.lit("N"))
