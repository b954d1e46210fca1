"""Date parsing and report date formats.

Partner extracts mix ISO dates, ISO timestamps and US ``M/d/yyyy`` dates with
junk such as ``TBD`` or ``2025-13-45``. Every cell is tried against the same
explicit format list; anything else (including impossible calendar dates)
reads as null. Parsing builds the value from its parts, so the result does
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressledger.functions.text import col_of, strip

# Accepted layouts: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and M/d/yyyy.
_ISO = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_timestamp(c: Column | str) -> Column:
    """Zone-free timestamp for a readable date or timestamp cell, else null.

    The text is first checked against the accepted layouts (US dates are
    rewritten to ISO order), then cast; impossible dates cast to null.
    """
    s = strip(c)
    iso_text = F.when(s.rlike(_ISO), s).when(s.rlike(_US), F.regexp_replace(s, _US, "$3-$1-$2"))
    return iso_text.try_cast("timestamp_ntz")


def parse_date(c: Column | str) -> Column:
    """Calendar date of a readable cell (any time of day dropped), else null."""
    return parse_timestamp(c).cast("date")


def is_unreadable_date(c: Column | str) -> Column:
    """True for non-blank text that is not a readable date."""
    s = strip(col_of(c))
    return s.isNotNull() & (s != "") & parse_timestamp(c).isNull()


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col_of(d).cast("date"), "month")


def format_short_date(d: Column | str) -> Column:
    """Report date text: unpadded month and day, two-digit year (``9/1/25``)."""
    return F.date_format(col_of(d), "M/d/yy")


def rebase_year(d: Column | str, as_of: _dt.date) -> Column:
    """Move a date into the year of ``as_of``; 29 February clamps to the 28th."""
    d = col_of(d).cast("date")
    return F.add_months(d, (F.lit(as_of.year) - F.year(d)) * 12)


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The reporting date: an explicit date, ISO text, or today when omitted."""
    if as_of is None:
        return _dt.date.today()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of
