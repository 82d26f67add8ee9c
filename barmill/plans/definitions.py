"""Default report date and shared SQL fragments."""

from datetime import date

from barmill.schemas import CORE_BAR, BAR_WITH_METADATA, FEED_HEADERS

DEFAULT_REPORT_DATE = date(2021, 9, 14)

CORE_COLUMNS_SQL = """isin, mnemonic, trade_date, bar_time,
    start_price, end_price, min_price, max_price, traded_volume"""

# Use isfinite, as DuckDB optimizes away "NOT isnan(x)" alongside "x > 0". Prices are never infinite.
IS_COMPLETE_SQL = """coalesce(
    isin IS NOT NULL AND mnemonic IS NOT NULL AND trade_date IS NOT NULL AND bar_time IS NOT NULL
    AND isfinite(start_price) AND isfinite(end_price) AND isfinite(min_price)
    AND isfinite(max_price) AND traded_volume IS NOT NULL, false)"""

IS_VALID_TIME_SQL = (
    "regexp_full_match(bar_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){1,2}')"
)

COMPLETE_BARS_SQL = f"(SELECT * FROM minute_bars WHERE {IS_COMPLETE_SQL})"

TIMED_BARS_SQL = f"""(
    SELECT *, trade_date + try_cast(bar_time AS TIME) AS moment
    FROM {COMPLETE_BARS_SQL} WHERE {IS_VALID_TIME_SQL})"""

LATEST_VERSIONS_SQL = f"""(
    SELECT * FROM {COMPLETE_BARS_SQL}
    QUALIFY 1 = row_number() OVER (PARTITION BY isin, trade_date, bar_time ORDER BY
        arrived_at DESC, traded_volume DESC, start_price DESC, end_price DESC, min_price DESC,
        max_price DESC, mnemonic DESC))"""


def ohlcv_sql(order_by: str = "bar_time") -> str:
    """Build the SQL for the five OHLCV aggregates, with bars sorted by ``order_by``."""
    return f"""
    first(start_price ORDER BY {order_by}, start_price) AS opening_price,
    last(start_price ORDER BY {order_by}, start_price) AS closing_price,
    min(min_price) AS min_price, max(max_price) AS max_price,
    sum(traded_volume)::BIGINT AS traded_volume"""


def previous_workday_sql(date_expr: str) -> str:
    """Build the SQL for the last workday (Monday to Friday) before ``date_expr``."""
    return f"({date_expr} - CASE isodow({date_expr}) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END)"


def pct_sql(value: str, baseline: str) -> str:
    """Build the SQL for the percent change from ``baseline`` to ``value``."""
    return f"(({value} - {baseline}) / nullif({baseline}, 0) * 100)"


def rounded_values_sql(alias: str, baseline: str) -> str:
    """Build the SQL for the six report metrics from an OHLCV table alias and a baseline price."""
    return f"""
    round_even({alias}.opening_price * 100, 0) / 100 AS opening_price,
    round_even({alias}.closing_price * 100, 0) / 100 AS closing_price,
    round_even({alias}.min_price * 100, 0) / 100 AS min_price,
    round_even({alias}.max_price * 100, 0) / 100 AS max_price,
    {alias}.traded_volume,
    round_even({pct_sql(f"{alias}.opening_price", baseline)} * 100, 0) / 100 AS pct"""


def daily_report_sql(bars_sql: str) -> str:
    """Build the daily report query over a subquery of complete bars."""
    return f"""
WITH days AS (SELECT isin, trade_date AS date, {ohlcv_sql()} FROM {bars_sql} GROUP BY isin, trade_date)
SELECT today.isin, today.date, {rounded_values_sql("today", "base.opening_price")}
FROM days today LEFT JOIN days base
    ON base.isin = today.isin AND base.date = {previous_workday_sql("today.date")}"""


def _fields_sql(line_expr: str) -> str:
    return f"""[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


def _typed_sql(name: str, sql_type: str) -> str:
    pattern = {
        "string": "(?s).*",
        "date": r"\d{4}-\d\d-\d\d",
        "double": r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *",
        "bigint": r" *[+-]?\d+ *",
    }[sql_type]
    return f"if(regexp_full_match(raw_{name}, '{pattern}'), try_cast(raw_{name} AS {sql_type}), NULL)"


_RAW_VALUES_SQL = ", ".join(
    f"""list_filter([fields[list_position(names, '{header}')]],
        lambda v: v NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'))[1] AS raw_{name}"""
    for name, header in FEED_HEADERS.items()
)

FILES_SQL = rf"""(
SELECT *, {_fields_sql("ltrim(header_line, chr(65279))")} AS names,
    list_has_all(names, {[FEED_HEADERS[name] for name in CORE_BAR]}) AS good_header,
    try_cast(regexp_extract(object_key, '^\d\d\d\d-\d\d-\d\d') AS DATE) AS file_date
FROM source_files)"""

RECORDS_SQL = f"""(
WITH split AS MATERIALIZED (
    SELECT object_key, file_date, names, good_header, {_fields_sql("line_text")} AS fields
    FROM source_lines JOIN {FILES_SQL} USING (object_key)
    WHERE header_line IS NOT NULL AND trim(line_text, ' ') <> ''
)
SELECT *, {", ".join(f"{_typed_sql(*column)} AS {column[0]}" for column in BAR_WITH_METADATA.items())},
    {" OR ".join(f"({name} IS NULL AND raw_{name} IS NOT NULL)" for name in CORE_BAR)} AS malformed,
    {" AND ".join(f"{name} IS NOT NULL" for name in CORE_BAR if name != "mnemonic")} AS has_values,
    has_values AND mnemonic IS NOT NULL AS complete
FROM (SELECT *, {_RAW_VALUES_SQL} FROM split))"""
