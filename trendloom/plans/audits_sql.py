"""DuckDB reference SQL for the audit queries, written for clarity rather than scale."""

from trendloom.plans.preparation_sql import (
    CLEAN_PRICES,
    FIRST_FUNDAMENTALS,
    JOIN_COMPANY_DATA,
    REPORT_HAS_FIGURES,
    TRAINING_ROWS,
)

PREVIEW_INPUTS = """
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY row_id)::INT AS row_no,
       row_id, ticker, row_date
FROM (SELECT 'prices', price_id, symbol, trade_date FROM prices
      UNION ALL
      SELECT 'fundamentals', fundamental_id, ticker_symbol, period_ending FROM fundamentals
      UNION ALL
      SELECT 'securities', security_id, ticker_symbol, date_first_added FROM securities
     ) AS inputs(table_name, row_id, ticker, row_date)
QUALIFY row_no <= 5
"""


def _missing_values_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, count(state) AS n_rows,
           count(*) FILTER (state = 'null') AS n_null, count(*) FILTER (state = 'nan') AS n_nan,
           count(*) FILTER (state <> 'present' AND n_gaps = 1) AS n_only
    FROM (SELECT column_name FROM (DESCRIBE {table}))
    LEFT JOIN (
        SELECT *, count(*) FILTER (state <> 'present') OVER (PARTITION BY row_no) AS n_gaps
        FROM (UNPIVOT (
            SELECT row_number() OVER () AS row_no,
                   CASE WHEN COLUMNS(*) IS NULL THEN 'null'
                        WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
                        THEN 'nan' ELSE 'present' END
            FROM {table})
            ON COLUMNS(* EXCLUDE row_no) INTO NAME column_name VALUE state)) USING (column_name)
    GROUP BY column_name
    """


MISSING_VALUE_PROFILE = "UNION ALL".join(
    map(_missing_values_sql, ("prices", "fundamentals", "securities", "quotes"))
)

STAGE_COUNTS = f"""
WITH sizes AS (SELECT count(*) AS n FROM ({TRAINING_ROWS}) GROUP BY label),
totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS prepared, ceil(prepared / 5)::BIGINT AS test,
           coalesce(count(*) * max(n), 0) AS balanced
    FROM sizes)
SELECT 'prices' AS stage, count(*) AS n_rows FROM prices
UNION ALL SELECT 'fundamentals', count(*) FROM fundamentals
UNION ALL SELECT 'securities', count(*) FROM securities
UNION ALL SELECT 'first_fundamentals', count(DISTINCT ticker_symbol) FROM fundamentals
UNION ALL SELECT 'joined', count(*) FROM ({JOIN_COMPANY_DATA})
UNION ALL SELECT 'prepared', prepared FROM totals
UNION ALL SELECT 'test', test FROM totals
UNION ALL SELECT 'train', prepared - test FROM totals
UNION ALL SELECT 'balanced', balanced FROM totals
"""

TICKER_ATTRITION = f"""
SELECT ticker, n_price_rows, coalesce(joined, 0) AS n_joined_rows,
       coalesce(trained, 0) AS n_training_rows,
       CASE WHEN trained > 0 THEN 'kept'
            WHEN fundamental_id IS NULL THEN 'no_fundamentals'
            WHEN n_sectors IS NULL THEN 'no_listing'
            WHEN NOT ({REPORT_HAS_FIGURES}) OR pe + roe IS NULL THEN 'incomplete_fundamentals'
            WHEN n_sectors = 0 THEN 'no_sector'
            WHEN n_joined_rows <= 252 THEN 'short_history' ELSE 'missing_values' END AS outcome
FROM (SELECT symbol AS ticker, count(*) AS n_price_rows FROM prices
      WHERE symbol IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT ticker, count(*) AS joined FROM ({JOIN_COMPANY_DATA}) GROUP BY ALL) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS trained FROM ({TRAINING_ROWS}) GROUP BY ALL) USING (ticker)
LEFT JOIN ({FIRST_FUNDAMENTALS}) USING (ticker)
LEFT JOIN (SELECT ticker_symbol AS ticker, count(gics_sector) AS n_sectors
           FROM securities GROUP BY ALL) USING (ticker)
"""

PRICE_HISTORY_AUDIT = f"""
WITH marked AS (
    SELECT *, trade_date < max(trade_date) OVER (PARTITION BY ticker ORDER BY price_id) AS is_late,
           count(*) OVER (PARTITION BY ticker, trade_date) > 1 AS is_repeated
    FROM ({CLEAN_PRICES})),
symbols AS (
    SELECT ticker, count(*) AS n_rows, count(DISTINCT trade_date) AS n_days,
           min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(*) FILTER (is_late) AS n_late,
           count(DISTINCT trade_date) FILTER (is_repeated) AS n_repeated_days,
           count(*) FILTER (close_price IS NULL OR close_price <= 0) AS n_bad_closes
    FROM marked GROUP BY ticker),
calendar AS (SELECT DISTINCT trade_date FROM marked)
SELECT * EXCLUDE (n_bad_closes),
       (SELECT count(*) FROM calendar WHERE trade_date BETWEEN first_date AND last_date) - n_days
           AS n_missing_days,
       n_bad_closes
FROM symbols
"""

FUNDAMENTALS_TIMING_AUDIT = f"""
SELECT ticker, used_period, count(*) AS n_rows, count(*) FILTER (is_ahead) AS n_ahead,
       count(*) FILTER (is_outdated) AS n_outdated,
       count(*) FILTER (NOT is_ahead AND NOT is_outdated) AS n_current
FROM (SELECT ticker, used_period, trade_date <= used_period AS is_ahead,
             EXISTS (FROM fundamentals WHERE ticker_symbol = ticker
                     AND period_ending > used_period AND period_ending < trade_date) AS is_outdated
      FROM ({CLEAN_PRICES})
      JOIN (SELECT ticker, period_ending AS used_period FROM ({FIRST_FUNDAMENTALS})) USING (ticker)
      WHERE used_period IS NOT NULL)
GROUP BY ticker, used_period
"""
