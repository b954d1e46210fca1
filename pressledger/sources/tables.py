"""Reading partner extracts and lookup lists.

Every table carries ``src_row``, the row's position in the partner's file.
It is the only notion of order in the library: "first" and "last" always mean
smallest and largest ``src_row``, so results never depend on how Spark split
or shuffled the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_COLUMN = "src_row"

# Cell texts that a CSV export means as "no value" (the pandas reader's default
# set, which the Bayhaven extract was produced against), matched on the whole
# cell exactly as stored.
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table (Parquet) from a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail early, naming every required column the table lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise KeyError(f"{what} is missing columns: {', '.join(missing)}")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_null_tokens(df: DataFrame, tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Turn the CSV "no value" tokens into nulls in every text column.

    Built as one SQL projection, so a wide extract costs one call to plan.
    """
    token_list = ", ".join(_sql_text(t) for t in tokens)
    exprs = []
    for f in df.schema.fields:
        quoted = "`" + f.name.replace("`", "``") + "`"
        if isinstance(f.dataType, T.StringType):
            exprs.append(f"CASE WHEN {quoted} IN ({token_list}) THEN NULL ELSE {quoted} END AS {quoted}")
        else:
            exprs.append(quoted)
    return df.selectExpr(*exprs)
