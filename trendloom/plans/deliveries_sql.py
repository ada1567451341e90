"""DuckDB reference SQL for the CSV ingestion queries, written for clarity rather than scale."""

from trendloom.plans.preparation_sql import (
    CLEAN_PRICES,
    ROWS_COMPLETE_BUT_FOR_RATIOS,
    SCALED_FEATURES,
    with_returns,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_SPLIT_LINES = f"""
SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+')
          THEN list_transform(
              regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
              lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
          END AS fields
FROM csv_lines
"""

_LINES_WITH_HEADER = f"""
SELECT line.* EXCLUDE (fields), head.fields AS header,
       list_transform(line.fields,
           lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN f END) AS fields,
       CASE WHEN line.line_no = 1 THEN 'header'
            WHEN line.line_text = '' THEN 'empty'
            WHEN line.line_text = head.line_text THEN 'repeated_header'
            WHEN len(line.fields) = len(head.fields) THEN 'record'
            ELSE 'bad_shape' END AS shape
FROM ({_SPLIT_LINES}) AS line
LEFT JOIN (FROM ({_SPLIT_LINES}) WHERE line_no = 1) AS head USING (file_name, file_kind)
"""


def _parse_number_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def _parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '\\d\\d\\d\\d-\\d\\d-\\d\\d')
        AND {text} >= '0001' THEN try_cast({text} AS DATE) END"""


def _validated_lines_sql(kind: str, **columns: tuple) -> str:
    """Build SQL that validates lines of one file kind, given a (header, parser) pair per column."""
    select_exprs, invalid_conditions = [], []
    for name, (header, parse) in columns.items():
        text = f"fields[list_position(header, '{header}')]"
        select_exprs.append(f"{parse(text)} AS {name}")
        invalid_conditions.append(f"({text} IS NOT NULL AND {name} IS NULL)")
    return f"""
    SELECT *, CASE WHEN shape <> 'record' THEN shape
                   WHEN {" OR ".join(invalid_conditions)} THEN 'bad_value' ELSE 'accepted' END AS status
    FROM (SELECT *, {", ".join(select_exprs)} FROM ({_LINES_WITH_HEADER}) WHERE file_kind = '{kind}')
    """


_PRICE_LINES = _validated_lines_sql(
    "prices",
    symbol=("symbol", str),
    trade_date=("date", _parse_date_sql),
    open_price=("open", _parse_number_sql),
    close_price=("close", _parse_number_sql),
    low_price=("low", _parse_number_sql),
    high_price=("high", _parse_number_sql),
    volume=("volume", _parse_number_sql),
)

_REPORT_LINES = _validated_lines_sql(
    "fundamentals",
    ticker=("Ticker Symbol", str),
    period_ending=("Period Ending", _parse_date_sql),
    total_revenue=("Total Revenue", _parse_number_sql),
    net_income=("Net Income", _parse_number_sql),
    total_equity=("Total Equity", _parse_number_sql),
    earnings_per_share=("Earnings Per Share", _parse_number_sql),
    shares_outstanding=("Shares Outstanding", _parse_number_sql),
    pe=("P/E", _parse_number_sql),
    roe=("ROE", _parse_number_sql),
)

_LISTING_LINES = _validated_lines_sql(
    "securities",
    ticker=("Ticker symbol", str),
    security_name=("Security", str),
    sector=("GICS Sector", str),
    sub_industry=("GICS Sub Industry", str),
    headquarters=("Headquarters", str),
    date_first_added=("Date first added", _parse_date_sql),
)

LOAD_PRICE_FILES = f"""
SELECT line_id, file_name, symbol, trade_date,
       open_price, close_price, low_price, high_price, volume
FROM ({_PRICE_LINES}) WHERE status = 'accepted'
"""

LOAD_FUNDAMENTALS_FILES = f"""
SELECT line_id, file_name, ticker, period_ending, total_revenue, net_income, total_equity,
       earnings_per_share, shares_outstanding, pe, roe,
       list_contains(header, 'P/E') AS has_pe, list_contains(header, 'ROE') AS has_roe
FROM ({_REPORT_LINES}) WHERE status = 'accepted'
"""

LOAD_SECURITIES_FILES = f"""
SELECT line_id, file_name, ticker, security_name, sector, sub_industry, headquarters,
       date_first_added
FROM ({_LISTING_LINES}) WHERE status = 'accepted'
"""

_ALL_LINES = f"""
SELECT *, ['date', 'symbol', 'close'] AS required FROM ({_PRICE_LINES})
UNION ALL BY NAME SELECT *, ['Ticker Symbol'] AS required FROM ({_REPORT_LINES})
UNION ALL BY NAME SELECT *, ['Ticker symbol', 'GICS Sector'] AS required FROM ({_LISTING_LINES})
"""

CSV_LOAD_REPORT = f"""
SELECT file_name, file_kind,
       count(*) FILTER (line_no <> 1) AS n_lines,
       count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'repeated_header') AS n_repeated_header,
       count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (status = 'bad_value') AS n_bad_value,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       coalesce(bool_and(list_has_all(header, required)), false) AS has_required
FROM ({_ALL_LINES})
GROUP BY file_name, file_kind
"""

REJECTED_CSV_LINES = f"""
SELECT file_name, file_kind, line_no, status AS reason, line_text
FROM ({_ALL_LINES}) WHERE status NOT IN ('header', 'empty', 'accepted')
"""

INFER_CSV_SCHEMAS = f"""
WITH lines AS ({_LINES_WITH_HEADER}),
names AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_no,
           unnest(header) AS column_name
    FROM lines WHERE shape = 'header'),
cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM lines WHERE shape = 'record'),
counts AS (
    SELECT file_name, names.column_no, column_name,
           count(line_no) - count(cell) AS n_missing, count({_parse_number_sql("cell")}) AS n_numeric,
           count(cell) - n_numeric AS n_text,
           bool_and(regexp_full_match(cell, '[+-]?\\d{{1,18}}')) AS all_whole
    FROM names LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, names.column_no, column_name)
SELECT file_name, column_no, column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN all_whole AND n_missing = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       n_missing, n_numeric, n_text
FROM counts
"""

LOAD_CSV_INFERRED = f"""
SELECT line_id, column_no, file_name, column_name, inferred_type,
       if(inferred_type = 'bigint', cell, NULL)::BIGINT AS bigint_value,
       if(inferred_type = 'double', cell, NULL)::DOUBLE AS double_value,
       if(inferred_type = 'string', cell, NULL) AS string_value
FROM (SELECT line_id, file_name, generate_subscripts(fields, 1)::INT AS column_no,
             unnest(fields) AS cell
      FROM ({_LINES_WITH_HEADER}) WHERE shape = 'record')
JOIN ({INFER_CSV_SCHEMAS}) USING (file_name, column_no)
"""

CSV_TO_TRAINING_TABLE = f"""
WITH prices AS (SELECT line_id AS price_id, * FROM ({LOAD_PRICE_FILES})),
fundamentals AS (
    SELECT line_id AS fundamental_id, ticker AS ticker_symbol, * FROM ({LOAD_FUNDAMENTALS_FILES})),
securities AS (
    SELECT line_id AS security_id, ticker AS ticker_symbol, sector AS gics_sector
    FROM ({LOAD_SECURITIES_FILES}))
SELECT price_id, security_id, ticker, trade_date, sector, pe, roe, ret_3m, ret_6m, ret_12m,
       {SCALED_FEATURES}, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_id
FROM ({ROWS_COMPLETE_BUT_FOR_RATIOS})
JOIN (SELECT fundamental_id, has_pe, has_roe FROM fundamentals) USING (fundamental_id)
WHERE (pe IS NOT NULL OR NOT has_pe) AND (roe IS NOT NULL OR NOT has_roe)
"""

MERGE_PRICE_DELIVERIES = f"""
SELECT symbol, trade_date, open_price, close_price, low_price, high_price, volume, source_id,
       CASE WHEN bool_and(delivered) OVER same_day THEN 'added'
            WHEN delivered THEN 'replaced' ELSE 'kept' END AS outcome
FROM (SELECT *, ticker AS symbol, price_id AS source_id, false AS delivered FROM ({CLEAN_PRICES})
      UNION ALL BY NAME
      SELECT *, line_id AS source_id, true AS delivered FROM ({LOAD_PRICE_FILES}))
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
WINDOW same_day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (same_day ORDER BY delivered DESC, source_id DESC) = 1
"""

_STORED_AND_NEW_PRICES = f"""
SELECT price_id AS row_id, ticker, trade_date, close_price, false AS is_new FROM ({CLEAN_PRICES})
UNION ALL
SELECT line_id, symbol, trade_date, close_price, true
FROM ({LOAD_PRICE_FILES})
LEFT JOIN (SELECT symbol, max(trade_date) AS last_day FROM prices GROUP BY symbol) USING (symbol)
WHERE symbol IS NOT NULL AND trade_date > coalesce(last_day, '-infinity')
"""

APPEND_NEW_RETURNS = f"""
SELECT row_id AS line_id, ticker, trade_date, close_price, ret_3m, ret_6m, ret_12m
FROM ({with_returns(_STORED_AND_NEW_PRICES, "is_new, trade_date, row_id")})
WHERE is_new
"""
