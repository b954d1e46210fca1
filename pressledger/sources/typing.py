"""Declared column types for partner extracts.

Two contracts exist. *Lenient* columns turn unreadable cells into nulls
(a fractional value in a whole-number column is still an error). *Strict*
columns must hold readable values: the whole table is validated in one
aggregate pass before anything is written, and the first offending column
(in declared order) is named in the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressledger.functions.dates import parse_date
from pressledger.functions.numbers import DECIMAL_OR_SCIENTIFIC, lenient_double, lenient_whole
from pressledger.functions.text import strip

# Northfield job lines: lenient whole numbers, lenient decimals and one date column.
NORTHFIELD_WHOLE = ("Year", "Period_No", "Job_Number")
NORTHFIELD_DECIMAL = ("Inches", "Revenue")
NORTHFIELD_DATES = ("First_Issue_Date",)

# Ridgeport order lines: strict whole ids, strict decimals and one lenient date.
RIDGEPORT_WHOLE = ("Ad_No", "Order_No")
RIDGEPORT_DECIMAL = ("Gross", "Extra", "Discount", "Agency_Comm", "Net", "Pct_Disc")
RIDGEPORT_DATES = ("Publication_Date",)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def apply_lenient_types(
    df: DataFrame,
    *,
    whole: Sequence[str] = (),
    decimal: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> DataFrame:
    """Cast declared columns leniently, in one ``select``; other columns pass through."""
    exprs = []
    for name in df.columns:
        if name in whole:
            exprs.append(lenient_whole(_c(name), name).alias(name))
        elif name in decimal:
            exprs.append(lenient_double(_c(name)).alias(name))
        elif name in dates:
            exprs.append(parse_date(_c(name)).alias(name))
        else:
            exprs.append(_c(name))
    return df.select(*exprs)


def _strict_violation(df: DataFrame, name: str, whole: bool) -> Column:
    """True where a strict cell is unreadable (or blank, for whole-number ids)."""
    field = df.schema[name].dataType
    c = _c(name)
    if isinstance(field, T.StringType):
        s = strip(c)
        number = F.when(s.rlike(DECIMAL_OR_SCIENTIFIC), s.try_cast("decimal(38,10)"))
        if whole:
            return number.isNull() | (number != F.floor(number))
        return s.isNotNull() & (s != "") & number.isNull()
    if isinstance(field, (T.FloatType, T.DoubleType)):
        if whole:
            return c.isNull() | F.isnan(c) | (c != F.floor(c))
        return F.lit(False)
    if isinstance(field, T.NumericType):
        return c.isNull() if whole else F.lit(False)
    return F.lit(True)


def validate_strict(df: DataFrame, *, whole: Sequence[str], decimal: Sequence[str]) -> None:
    """Fail, naming the first offending column, when any strict cell is unreadable."""
    checks = [name for name in df.columns if name in whole or name in decimal]
    if not checks:
        return
    counts = df.agg(
        *[F.count_if(_strict_violation(df, n, n in whole)).alias(n) for n in checks]
    ).first()
    for name in checks:
        if counts[name]:
            raise ValueError(f"column {name} has {counts[name]} unreadable or blank values")


def apply_strict_types(
    df: DataFrame,
    *,
    whole: Sequence[str],
    decimal: Sequence[str],
    dates: Sequence[str] = (),
    validate: bool = True,
) -> DataFrame:
    """Validate strict columns, then cast: whole ids to bigint, amounts to double."""
    if validate:
        validate_strict(df, whole=whole, decimal=decimal)
    exprs = []
    for name in df.columns:
        c = _c(name)
        string = isinstance(df.schema[name].dataType, T.StringType)
        if name in whole:
            value = strip(c).cast("decimal(38,10)").cast("decimal(38,0)") if string else c
            exprs.append(value.cast("bigint").alias(name))
        elif name in decimal:
            value = F.when(strip(c) != "", strip(c)).cast("double") if string else c
            exprs.append(value.cast("double").alias(name))
        elif name in dates:
            exprs.append(parse_date(c).alias(name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def market_job_lines_typed(lines: DataFrame) -> DataFrame:
    """Northfield job lines with the extract's declared lenient types."""
    return apply_lenient_types(
        lines, whole=NORTHFIELD_WHOLE, decimal=NORTHFIELD_DECIMAL, dates=NORTHFIELD_DATES
    )


def order_lines_strict_typed(lines: DataFrame, *, validate: bool = True) -> DataFrame:
    """Ridgeport order lines with the extract's strict declared types."""
    return apply_strict_types(
        lines, whole=RIDGEPORT_WHOLE, decimal=RIDGEPORT_DECIMAL, dates=RIDGEPORT_DATES, validate=validate
    )
