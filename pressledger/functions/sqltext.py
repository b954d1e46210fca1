"""The library's cleaning rules written as DuckDB SQL text.

Reference SQL that states what a job returns (used to test the Spark jobs)
is built from these fragments, so each rule is spelled once. Each function
takes a SQL expression and returns a SQL expression.
"""

from __future__ import annotations

# Unicode whitespace, as stripped by the Spark expressions.
_SPACE = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
PLAIN_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"
DECIMAL_OR_SCIENTIFIC = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
PARTNERS_CTE = "partners AS (SELECT * FROM (VALUES ('Northfield'), ('Ridgeport'), ('Bayhaven')) t(partner))"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def fold(x: str) -> str:
    """Upper then lower case, with the two full case mappings Spark applies (ß, İ)."""
    return f"lower(upper(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), '[ßẞ]', 'ss', 'g')))"


def key_fold(x: str) -> str:
    return f"nullif({fold(strip(x))}, '')"


def key_fold_numeric(x: str) -> str:
    return f"nullif(regexp_replace({fold(strip(x))}, '\\.0+$', ''), '')"


def contains_folded(text: str, needle: str) -> str:
    return f"coalesce(strpos({fold(text)}, {fold(needle)}) > 0, false)"


def amount_or_zero(x: str) -> str:
    s = strip(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '{PLAIN_DECIMAL}') "
        f"THEN try_cast({s} AS DECIMAL(18,4)) END, 0)::DECIMAL(18,4)"
    )


def plain_amount(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{PLAIN_DECIMAL}') THEN try_cast({s} AS DECIMAL(18,4)) END"


def timestamp(x: str) -> str:
    """Readable date or timestamp text as a timestamp, else null."""
    s = strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({s}, '%m/%d/%Y') END"
    )


def date(x: str) -> str:
    return f"CAST({timestamp(x)} AS DATE)"


def month(x: str) -> str:
    return f"CAST(date_trunc('month', {x}) AS DATE)"


def canonical_order_id(x: str) -> str:
    t = f"replace({strip(x)}, ',', '')"
    d = f"try_cast({t} AS DECIMAL(38,10))"
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '{DECIMAL_OR_SCIENTIFIC}') AND {d} = floor({d}) "
        f"THEN CAST(CAST({d} AS DECIMAL(38,0)) AS VARCHAR) ELSE {fold(t)} END, '')"
    )


def csv_null(x: str) -> str:
    """The CSV "no value" tokens as null."""
    tokens = (
        "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
        "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
    )
    return f"CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END"


def whole_number(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{DECIMAL_OR_SCIENTIFIC}') THEN CAST(CAST({s} AS DECIMAL(38,10)) AS BIGINT) END"


def lenient_double(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{DECIMAL_OR_SCIENTIFIC}') THEN try_cast({s} AS DOUBLE) END"


def typed_job_lines(table: str = "market_job_lines") -> str:
    """The Northfield job lines with their declared lenient types, as a SELECT."""
    return f"""SELECT {whole_number('Year')} AS Year, {whole_number('Period_No')} AS Period_No,
       {whole_number('Job_Number')} AS Job_Number, Child_Acct_No, {lenient_double('Inches')} AS Inches, Ad_Type,
       Section, Class_Code, WoRev_Bill_Cycle, Child_Acct_Name, {date('First_Issue_Date')} AS First_Issue_Date,
       Full_Name_LF, Business_Unit_GL, GL_LOB_L1, Pub, {lenient_double('Revenue')} AS Revenue, src_row,
       Revenue AS raw_revenue
FROM {table}"""
