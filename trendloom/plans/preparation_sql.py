"""DuckDB SQL for the data preparation queries, written for clarity rather than scale."""


def nan_to_null_sql(*columns: str) -> str:
    """Build a select list that replaces NaN with null in the given columns.

    Values are compared as strings because DuckDB evaluates ``isnan`` using Parquet statistics,
    which omit NaN.
    """
    return ", ".join(
        f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}" for name in columns
    )


CLEAN_PRICES = f"""
SELECT price_id, symbol AS ticker, trade_date,
       {nan_to_null_sql("open_price", "close_price", "low_price", "high_price", "volume")}
FROM prices
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
"""

FIRST_FUNDAMENTALS = f"""
SELECT ticker_symbol AS ticker, fundamental_id, period_ending,
       {nan_to_null_sql("total_revenue", "net_income", "total_equity", "earnings_per_share")},
       {nan_to_null_sql("shares_outstanding", "pe", "roe")},
       count(*) OVER (PARTITION BY ticker_symbol) AS n_reports
FROM fundamentals
WHERE ticker_symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker_symbol ORDER BY fundamental_id) = 1
"""

LABEL = """
CASE WHEN ret_3m > 0.2e0 THEN 'StrongBuy' WHEN ret_3m > 0.1e0 THEN 'Buy'
     WHEN ret_3m < -0.2e0 THEN 'StrongSell' WHEN ret_3m < -0.1e0 THEN 'Sell' ELSE 'Hold' END
"""

# Not-null check for the required report fields; a sum is null if any term is null.
REPORT_HAS_FIGURES = """
period_ending IS NOT NULL
AND total_revenue + net_income + total_equity + earnings_per_share + shares_outstanding IS NOT NULL
"""

SCALED_FEATURES = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN {name} - {name}
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}_scaled"""
    for name in ("ret_3m", "ret_6m", "ret_12m", "pe", "roe")
)


def with_returns(query: str, order_by: str) -> str:
    """Build SQL that adds trailing returns per ticker to ``query``."""
    return f"""
    SELECT *, p / nullif(lag(p, 63) OVER series, 0) - 1 AS ret_3m,
              p / nullif(lag(p, 126) OVER series, 0) - 1 AS ret_6m,
              p / nullif(lag(p, 252) OVER series, 0) - 1 AS ret_12m
    FROM (SELECT *, last_value(close_price IGNORE NULLS)
                    OVER (PARTITION BY ticker ORDER BY {order_by}) AS p
          FROM ({query}))
    WINDOW series AS (PARTITION BY ticker ORDER BY {order_by})
    """


_JOINED_ROWS = f"""
SELECT *
FROM ({CLEAN_PRICES})
JOIN ({FIRST_FUNDAMENTALS}) USING (ticker)
JOIN (SELECT ticker_symbol AS ticker, security_id, gics_sector AS sector FROM securities)
     USING (ticker)
"""

JOIN_COMPANY_DATA = f"""
SELECT price_id, security_id, fundamental_id, ticker, trade_date, close_price, pe, roe, sector
FROM ({_JOINED_ROWS})
"""

POINT_IN_TIME_FUNDAMENTALS = f"""
WITH filings AS (
    SELECT *, row_number() OVER period AS filing_no,
           first(if(published_on > period_ending, published_on, period_ending + 90)) OVER period
               AS first_day
    FROM fundamentals LEFT JOIN report_releases USING (fundamental_id)
    WHERE period_ending IS NOT NULL
    WINDOW period AS (PARTITION BY ticker_symbol, period_ending ORDER BY fundamental_id))
SELECT price_id, ticker, trade_date, period_ending, fundamental_id, public_on,
       {nan_to_null_sql("pe", "roe")}
FROM ({CLEAN_PRICES})
LEFT JOIN (SELECT *, if(filing_no = 1, first_day, published_on) AS public_on
           FROM filings WHERE filing_no = 1 OR published_on > first_day)
     ON ticker_symbol = ticker AND public_on < trade_date
QUALIFY row_number() OVER (
    PARTITION BY price_id ORDER BY period_ending DESC, fundamental_id DESC) = 1
"""

HORIZON_RETURNS = f"""
SELECT price_id, ticker, trade_date, close_price, ret_3m, ret_6m, ret_12m
FROM ({with_returns(CLEAN_PRICES, "trade_date, price_id")})
"""

ROWS_COMPLETE_BUT_FOR_RATIOS = f"""
SELECT *, {LABEL} AS label
FROM ({with_returns(_JOINED_ROWS, "trade_date, price_id, security_id")})
WHERE ret_3m + ret_6m + ret_12m IS NOT NULL
  AND open_price + close_price + low_price + high_price + volume IS NOT NULL
  AND sector IS NOT NULL AND {REPORT_HAS_FIGURES}
"""

TRAINING_ROWS = (
    f"SELECT * FROM ({ROWS_COMPLETE_BUT_FOR_RATIOS}) WHERE pe + roe IS NOT NULL"
)

PREPARE_TRAINING_TABLE = f"""
SELECT price_id, security_id, ticker, trade_date, sector, close_price, pe, roe,
       ret_3m, ret_6m, ret_12m, {SCALED_FEATURES}
FROM ({TRAINING_ROWS})
"""

LABEL_TRAINING_ROWS = f"""
SELECT price_id, security_id, ticker, trade_date, ret_3m, label,
       (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_id
FROM ({TRAINING_ROWS})
"""

FIT_FEATURE_SCALER = f"""
SELECT feature, count(*) AS n_rows, avg(x) AS mean_value,
       CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale_value
FROM (SELECT ret_3m, ret_6m, ret_12m, pe, roe FROM ({TRAINING_ROWS}))
UNPIVOT (x FOR feature IN (ret_3m, ret_6m, ret_12m, pe, roe))
GROUP BY feature
"""
