"""Data-quality jobs: type profiles, quarantines of unreadable cells, lookup
list health and key coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressledger.functions import sqltext as Q
from pressledger.functions.dates import is_unreadable_date, parse_timestamp
from pressledger.functions.numbers import DECIMAL_OR_SCIENTIFIC, is_number
from pressledger.functions.text import fold, key_fold_numeric, key_strip, strip
from pressledger.operators import lookups as L
from pressledger.plans.inputs import Inputs
from pressledger.sinks.publish import write_table
from pressledger.sources.tables import ORDER_COLUMN, apply_null_tokens

# Date cells checked by the date quarantine: (table, column).
DATE_CELLS = (
    ("market_job_lines", "First_Issue_Date"),
    ("order_lines", "Publication_Date"),
    ("insert_lines", "Insert_Date"),
    ("strategic_accounts", "Strategic_End_Date"),
    ("welcome_back_orders", "Welcome_Back_End_Date"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- quarantines


def unparseable_dates(inputs: Inputs) -> DataFrame:
    """Rows whose date cell holds non-blank text that is not a readable date."""
    return _union(
        [
            inputs[t]
            .where(is_unreadable_date(c))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), ORDER_COLUMN, F.col(c).alias("raw"))
            for t, c in DATE_CELLS
        ]
    )


def unparseable_dates_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date quarantine table and return what was written."""
    return write_table(spark, unparseable_dates(Inputs(spark, data_dir)), "quarantine/unparseable_dates")


def amount_junk(inputs: Inputs) -> DataFrame:
    """Job lines whose revenue text is present but not a number (so it counts as zero)."""
    lines = inputs["market_job_lines"]
    return lines.where(F.col("Revenue").isNotNull() & ~is_number("Revenue")).select(
        ORDER_COLUMN, "Job_Number", "Revenue"
    )


def amount_junk_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revenue-junk quarantine table and return what was written."""
    return write_table(spark, amount_junk(Inputs(spark, data_dir)), "quarantine/amount_junk")


# ---------------------------------------------------------------- column profile


def _text_profile(df: DataFrame, table: str) -> DataFrame:
    """Per text column: rows, nulls and the inferred label, from one unpivoted aggregate."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return None
    long = df.unpivot([], text_cols, "column_name", "value").select(
        "column_name", "value", strip("value").alias("s")
    )
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("s").rlike(r"^[+-]?\d+$")).alias("_whole"),
        F.count_if(F.col("s").rlike(DECIMAL_OR_SCIENTIFIC)).alias("_number"),
        F.count_if(F.lower(F.col("s")).isin("true", "false")).alias("_bool"),
    )
    present = F.col("rows") - F.col("nulls")
    label = (
        F.when(present == 0, "float")
        .when((F.col("_whole") == present) & (F.col("nulls") == 0), "int")
        .when(F.col("_number") == present, "float")
        .when(F.col("_bool") == present, "bool")
        .otherwise("str")
    )
    return agg.select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", label.alias("label"))


def _typed_profile(df: DataFrame, table: str) -> DataFrame | None:
    """Per stored numeric column: rows, nulls and the label of its stored type."""
    typed = [f for f in df.schema.fields if not isinstance(f.dataType, T.StringType) and f.name != ORDER_COLUMN]
    if not typed:
        return None
    aggs = []
    for f in typed:
        label = "int" if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)) else (
            "bool" if isinstance(f.dataType, T.BooleanType) else "float"
        )
        aggs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(f"`{f.name}`").isNull()).alias("nulls"),
                F.lit(label).alias("label"),
            )
        )
    row = df.agg(F.array(*aggs).alias("cols"))
    return row.select(F.explode("cols").alias("c")).select(
        F.lit(table).alias("table_name"), "c.column_name", "c.rows", "c.nulls", "c.label"
    )


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, null count and inferred type label of every column of the three extracts."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "market_job_lines": inputs["market_job_lines"],
        "order_lines": inputs["order_lines"],
        "insert_lines": apply_null_tokens(inputs["insert_lines"]),
    }
    parts = []
    for name, df in tables.items():
        df = df.drop(ORDER_COLUMN)
        for part in (_text_profile(df, name), _typed_profile(df, name)):
            if part is not None:
                parts.append(part)
    return _union(parts)


# ---------------------------------------------------------------- list health


def _partners_named(company: F.Column) -> F.Column:
    """Report partners a Company text names, or ``other`` when it names none."""
    named = F.filter(
        F.array(*[F.lit(p) for p in L.REPORT_PARTNERS]),
        lambda p: F.coalesce(F.instr(fold(company), F.lower(F.upper(p))) > 0, F.lit(False)),
    )
    return F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("other")))


def strategic_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the strategic account and welcome-back lists per partner, by usability reason."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs["strategic_accounts"].select(
        F.lit("strategic_accounts").alias("list_name"),
        F.explode(_partners_named(F.col("Company"))).alias("partner"),
        F.when(parse_timestamp("Strategic_End_Date").isNull(), "bad_date")
        .when(key_strip("Account_Number").isNull() & key_strip("Complete_Name").isNull(), "no_key")
        .otherwise("usable")
        .alias("reason"),
    )
    welcome = inputs["welcome_back_orders"].select(
        F.lit("welcome_back_orders").alias("list_name"),
        F.explode(_partners_named(F.col("Company"))).alias("partner"),
        F.when(parse_timestamp("Welcome_Back_End_Date").isNull(), "bad_date")
        .when(key_strip("Order_Number").isNull(), "no_key")
        .otherwise("usable")
        .alias("reason"),
    )
    return accounts.unionByName(welcome).groupBy("list_name", "partner", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _fact_order_keys(inputs: Inputs) -> DataFrame:
    """Distinct normalised order ids per partner extract."""
    north = inputs["market_job_lines"].select(F.lit(L.NORTHFIELD).alias("partner"), key_fold_numeric("Job_Number").alias("key"))
    ridge = inputs["order_lines"].select(
        F.lit(L.RIDGEPORT).alias("partner"), key_fold_numeric(F.col("Order_No").cast("string")).alias("key")
    )
    bay = inputs["insert_lines"].select(
        F.lit(L.BAYHAVEN).alias("partner"), key_fold_numeric(F.regexp_replace("OrderURN", ",", "")).alias("key")
    )
    return _union([north, ridge, bay]).where(F.col("key").isNotNull()).distinct()


def lookup_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list and partner: distinct listed order keys, and how many the partner's extract holds."""
    inputs = Inputs(spark, data_dir)
    lists = []
    for list_name in ("strategic_orders", "welcome_back_orders"):
        for partner in L.REPORT_PARTNERS:
            lists.append(
                L.for_partner(inputs[list_name], "Company", partner).select(
                    F.lit(list_name).alias("list_name"), F.lit(partner).alias("partner"), key_fold_numeric("Order_Number").alias("key")
                )
            )
    lists.append(
        inputs["immigration_orders"].select(
            F.lit("immigration_orders").alias("list_name"), F.lit(L.BAYHAVEN).alias("partner"), key_fold_numeric("Order_Number").alias("key")
        )
    )
    listed = _union(lists).where(F.col("key").isNotNull()).distinct()
    found = listed.join(_fact_order_keys(inputs), ["partner", "key"], "left_semi")
    listed_n = listed.groupBy("list_name", "partner").agg(F.count(F.lit(1)).alias("listed"))
    found_n = found.groupBy("list_name", "partner").agg(F.count(F.lit(1)).alias("found"))
    pairs = [(name, partner) for name in ("strategic_orders", "welcome_back_orders") for partner in L.REPORT_PARTNERS]
    every = spark.createDataFrame([*pairs, ("immigration_orders", L.BAYHAVEN)], "list_name string, partner string")
    counts = every.join(listed_n, ["list_name", "partner"], "left").join(found_n, ["list_name", "partner"], "left")
    return counts.select(
        "list_name", "partner",
        F.coalesce(F.col("listed"), F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("found"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

UNPARSEABLE_DATES_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, src_row, {c} AS raw FROM {t} "
    f"WHERE {Q.strip(c)} IS NOT NULL AND {Q.strip(c)} <> '' AND {Q.timestamp(c)} IS NULL"
    for t, c in DATE_CELLS
)

_NAMED = (
    "CASE WHEN len(list_filter(['Northfield', 'Ridgeport', 'Bayhaven'], lambda p: {c})) > 0 "
    "THEN list_filter(['Northfield', 'Ridgeport', 'Bayhaven'], lambda p: {c}) ELSE ['other'] END"
).format(c=Q.contains_folded("Company", "p"))

STRATEGIC_LIST_QUALITY_SQL = f"""
WITH rows AS (
  SELECT 'strategic_accounts' AS list_name, unnest({_NAMED}) AS partner,
         CASE WHEN {Q.timestamp('Strategic_End_Date')} IS NULL THEN 'bad_date'
              WHEN nullif({Q.strip('Account_Number')}, '') IS NULL AND nullif({Q.strip('Complete_Name')}, '') IS NULL THEN 'no_key'
              ELSE 'usable' END AS reason
  FROM strategic_accounts
  UNION ALL
  SELECT 'welcome_back_orders', unnest({_NAMED}),
         CASE WHEN {Q.timestamp('Welcome_Back_End_Date')} IS NULL THEN 'bad_date'
              WHEN nullif({Q.strip('Order_Number')}, '') IS NULL THEN 'no_key'
              ELSE 'usable' END
  FROM welcome_back_orders)
SELECT list_name, partner, reason, count(*) AS rows FROM rows GROUP BY 1, 2, 3
"""

LOOKUP_KEY_COVERAGE_SQL = f"""
WITH {Q.PARTNERS_CTE},
listed AS (
  SELECT DISTINCT 'strategic_orders' AS list_name, p.partner, {Q.key_fold_numeric('o.Order_Number')} AS key
  FROM strategic_orders o JOIN partners p ON {Q.contains_folded('o.Company', 'p.partner')}
  UNION
  SELECT DISTINCT 'welcome_back_orders', p.partner, {Q.key_fold_numeric('w.Order_Number')}
  FROM welcome_back_orders w JOIN partners p ON {Q.contains_folded('w.Company', 'p.partner')}
  UNION
  SELECT DISTINCT 'immigration_orders', 'Bayhaven', {Q.key_fold_numeric('Order_Number')} FROM immigration_orders),
facts AS (
  SELECT DISTINCT 'Northfield' AS partner, {Q.key_fold_numeric('Job_Number')} AS key FROM market_job_lines
  UNION
  SELECT DISTINCT 'Ridgeport', {Q.key_fold_numeric('CAST(Order_No AS VARCHAR)')} FROM order_lines
  UNION
  SELECT DISTINCT 'Bayhaven', {Q.key_fold_numeric("replace(OrderURN, ',', '')")} FROM insert_lines)
SELECT l.list_name, l.partner, count(*) AS listed, count(f.key) AS found
FROM listed l LEFT JOIN facts f ON f.partner = l.partner AND f.key = l.key
WHERE l.key IS NOT NULL
GROUP BY 1, 2
"""

_TEXT_UNPIVOT = "SELECT * FROM ({source}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"

COLUMN_TYPE_PROFILE_SQL = f"""
WITH cells AS (
  SELECT 'market_job_lines' AS table_name, * FROM (
    {_TEXT_UNPIVOT.format(source='SELECT * EXCLUDE (src_row) FROM market_job_lines')})
  UNION ALL
  SELECT 'order_lines', * FROM (
    {_TEXT_UNPIVOT.format(source='SELECT Booking_Person, Pat, Publication_Date, Media, Section, Customer FROM order_lines')})
  UNION ALL
  SELECT 'insert_lines', * FROM (
    {_TEXT_UNPIVOT.format(source='SELECT ' + Q.csv_null('COLUMNS(* EXCLUDE (src_row))') + ' FROM insert_lines')})),
counted AS (
  SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
         count(*) FILTER (WHERE regexp_full_match({Q.strip('value')}, '[+-]?\\d+')) AS whole,
         count(*) FILTER (WHERE regexp_full_match({Q.strip('value')}, '{Q.DECIMAL_OR_SCIENTIFIC}')) AS number,
         count(*) FILTER (WHERE lower({Q.strip('value')}) IN ('true', 'false')) AS boolean
  FROM cells GROUP BY 1, 2)
SELECT table_name, column_name, rows, nulls,
       CASE WHEN rows - nulls = 0 THEN 'float'
            WHEN whole = rows - nulls AND nulls = 0 THEN 'int'
            WHEN number = rows - nulls THEN 'float'
            WHEN boolean = rows - nulls THEN 'bool' ELSE 'str' END AS label
FROM counted
UNION ALL
SELECT 'order_lines', name, n, nulls, label FROM (
  SELECT 'Ad_No' AS name, count(*) AS n, count(*) FILTER (WHERE Ad_No IS NULL) AS nulls, 'int' AS label FROM order_lines
  UNION ALL SELECT 'Order_No', count(*), count(*) FILTER (WHERE Order_No IS NULL), 'int' FROM order_lines
  UNION ALL SELECT 'Gross', count(*), count(*) FILTER (WHERE Gross IS NULL), 'float' FROM order_lines
  UNION ALL SELECT 'Extra', count(*), count(*) FILTER (WHERE Extra IS NULL), 'float' FROM order_lines
  UNION ALL SELECT 'Discount', count(*), count(*) FILTER (WHERE Discount IS NULL), 'float' FROM order_lines
  UNION ALL SELECT 'Agency_Comm', count(*), count(*) FILTER (WHERE Agency_Comm IS NULL), 'float' FROM order_lines
  UNION ALL SELECT 'Net', count(*), count(*) FILTER (WHERE Net IS NULL), 'float' FROM order_lines
  UNION ALL SELECT 'Pct_Disc', count(*), count(*) FILTER (WHERE Pct_Disc IS NULL), 'float' FROM order_lines)
"""
