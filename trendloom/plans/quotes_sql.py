"""DuckDB SQL for the quote and signal queries, written for clarity rather than scale."""

from trendloom.plans.evaluation_sql import scored
from trendloom.plans.preparation_sql import FIRST_FUNDAMENTALS, nan_to_null_sql

_OHLCV_COLUMNS = "open_price, high_price, low_price, close_price, adj_close, volume"
_FIRST_LOAD = "(FROM quotes WHERE fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')"
_SECOND_LOAD = "(FROM quotes WHERE fetched_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00')"


def _current_quotes_sql(source: str) -> str:
    return f"""
    SELECT ticker, quote_date, quote_id,
           {nan_to_null_sql("open_price", "high_price", "low_price", "close_price", "adj_close")},
           volume, fetched_at
    FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, quote_date ORDER BY fetched_at DESC, quote_id DESC) = 1
    """


def with_indicators(
    query: str, partition_by: str = "ticker", price_col: str = "adj_close"
) -> str:
    """Build SQL that adds daily return, moving average and volatility per series to ``query``."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY quote_date"
    return f"""
    SELECT *,
           CASE WHEN count({price_col}) OVER recent = 20 THEN avg({price_col}) OVER recent END
               AS moving_avg,
           CASE WHEN count(ret_1d) OVER recent = 20 THEN stddev_samp(ret_1d) OVER recent END
               AS volatility
    FROM (SELECT *, p / nullif(lag(p) OVER ({window_spec}), 0) - 1 AS ret_1d
          FROM (SELECT *, last_value({price_col} IGNORE NULLS) OVER ({window_spec}) AS p FROM ({query})))
    WINDOW recent AS ({window_spec} ROWS 19 PRECEDING)
    """


def _scorable_quotes_sql(quotes_sql: str, partition_by: str = "ticker") -> str:
    return f"""
    FROM ({with_indicators(quotes_sql, partition_by)})
    WHERE open_price + high_price + low_price + close_price + adj_close + volume
          + ret_1d + moving_avg + volatility IS NOT NULL
    """


def with_signals(quotes_sql: str, partition_by: str = "ticker") -> str:
    """Build SQL that selects the scorable rows of ``quotes_sql`` with their predicted signal."""
    scored_sql = scored(
        _scorable_quotes_sql(quotes_sql, partition_by),
        "daily_signal",
        ("ret_1d", "moving_avg", "volatility"),
    )
    return f"SELECT *, predicted AS signal FROM ({scored_sql})"


CURRENT_QUOTES = _current_quotes_sql("quotes")

TRAILING_YEAR_QUOTES = f"""
SELECT ticker, quote_date, {_OHLCV_COLUMNS} FROM ({CURRENT_QUOTES})
WHERE quote_date >= DATE '2024-01-17' - 365 AND quote_date < DATE '2024-01-17'
"""

QUOTE_INDICATORS = f"""
SELECT ticker, quote_date, adj_close, ret_1d, moving_avg, volatility
FROM ({with_indicators(CURRENT_QUOTES)})
"""

TICKER_RISK_REPORT = f"""
WITH returns AS (
    SELECT ticker, quote_date, lag(quote_date) OVER days AS since, p / lag(p) OVER days - 1 AS r,
           1 - p / max(p) OVER days AS drawdown
    FROM (SELECT *, if(adj_close > 0, adj_close, NULL) AS p FROM ({CURRENT_QUOTES}))
    WINDOW days AS (PARTITION BY ticker ORDER BY quote_date))
SELECT ticker, count(r) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS volatility,
       -quantile_cont(r, 0.05) AS value_at_risk, max(drawdown) AS max_drawdown,
       if(count(DISTINCT m) FILTER (r IS NOT NULL) > 1, regr_slope(r, m), NULL) AS beta
FROM returns
LEFT JOIN (SELECT quote_date, since, r AS m FROM returns WHERE ticker = '^NYA')
     USING (quote_date, since)
GROUP BY ticker
"""

_SCALED_INDICATORS = f"""
SELECT ticker, quote_date, feature, (x - mean) / scale AS z
FROM (SELECT ticker, quote_date, ret_1d, moving_avg, volatility FROM ({_scorable_quotes_sql(CURRENT_QUOTES)}))
     UNPIVOT (x FOR feature IN (ret_1d, moving_avg, volatility))
JOIN (SELECT unnest(feature_names) AS feature, unnest(feature_means) AS mean,
             unnest(feature_scales) AS scale
      FROM saved_models WHERE model_name = 'daily_signal') USING (feature)
"""

APPLY_SAVED_SCALER = f"""
SELECT ticker, quote_date, max(z) FILTER (feature = 'ret_1d') AS ret_1d_scaled,
       max(z) FILTER (feature = 'moving_avg') AS moving_avg_scaled,
       max(z) FILTER (feature = 'volatility') AS volatility_scaled
FROM ({_SCALED_INDICATORS}) GROUP BY ticker, quote_date
"""

FEATURE_DRIFT = f"""
SELECT date_trunc('month', quote_date)::DATE AS month_start, feature, count(*) AS n_rows,
       avg(z) AS mean_z, stddev_pop(z) AS std_z, count(*) FILTER (abs(z) > 3) AS n_extreme
FROM ({_SCALED_INDICATORS}) GROUP BY month_start, feature
"""

SCORE_ALL_QUOTES = f"""
SELECT ticker, quote_date, signal, probability FROM ({with_signals(CURRENT_QUOTES)})
"""

LATEST_SIGNAL_SCREEN = f"""
SELECT ticker, last_quote_date, quote_date AS signal_date, signal, probability, sector, pe, roe
FROM (SELECT ticker, max(quote_date) AS last_quote_date FROM quotes GROUP BY ticker)
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM ({SCORE_ALL_QUOTES}) ORDER BY quote_date DESC)
     USING (ticker)
LEFT JOIN (SELECT DISTINCT ON (ticker) ticker_symbol AS ticker, gics_sector AS sector
           FROM securities ORDER BY security_id) USING (ticker)
LEFT JOIN ({FIRST_FUNDAMENTALS}) USING (ticker)
"""

SIGNAL_RUNS = f"""
SELECT ticker, min(quote_date) AS first_date, max(quote_date) AS last_date, signal,
       lag(signal) OVER (PARTITION BY ticker ORDER BY min(quote_date)) AS previous_signal,
       count(*) AS n_days
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY quote_date)
                - row_number() OVER (PARTITION BY ticker, signal ORDER BY quote_date) AS run
      FROM ({SCORE_ALL_QUOTES}))
GROUP BY ticker, signal, run
"""

SIGNAL_OUTCOMES = f"""
SELECT signal, date_trunc('month', quote_date)::DATE AS month_start, count(*) AS n_signals,
       count(outcome) AS n_outcomes, count(*) FILTER (outcome > 0) AS n_up,
       avg(outcome) AS mean_outcome
FROM ({SCORE_ALL_QUOTES})
JOIN (SELECT ticker, quote_date,
             lead(adj_close, 20) OVER (PARTITION BY ticker ORDER BY quote_date)
             / nullif(adj_close, 0) - 1 AS outcome
      FROM ({CURRENT_QUOTES})) USING (ticker, quote_date)
GROUP BY signal, month_start
"""

SIGNAL_BACKTEST = f"""
SELECT signal, next_date AS quote_date, count(*) AS n_tickers, avg(next_return) AS mean_return,
       product(1 + avg(next_return)) OVER (PARTITION BY signal ORDER BY next_date) AS growth
FROM ({SCORE_ALL_QUOTES})
JOIN (SELECT *, lead(quote_date) OVER days AS next_date,
             lead(adj_close) OVER days / adj_close - 1 AS next_return
      FROM ({CURRENT_QUOTES}) WHERE adj_close > 0
      WINDOW days AS (PARTITION BY ticker ORDER BY quote_date)) USING (ticker, quote_date)
WHERE ticker <> '^NYA' AND next_return IS NOT NULL
GROUP BY signal, next_date
"""

SECTOR_SIGNAL_BREADTH = f"""
SELECT gics_sector AS sector, quote_date,
       count(DISTINCT ticker) FILTER (signal = 'Buy') AS n_buy,
       count(DISTINCT ticker) FILTER (signal = 'Hold') AS n_hold,
       count(DISTINCT ticker) FILTER (signal = 'Sell') AS n_sell,
       (n_buy - n_sell) / (n_buy + n_hold + n_sell) AS breadth
FROM ({SCORE_ALL_QUOTES}) JOIN securities ON ticker = ticker_symbol
WHERE gics_sector IS NOT NULL
GROUP BY sector, quote_date
"""

UPSERT_QUOTE_STORE = f"""
SELECT * EXCLUDE (old_bar, mentioned),
       CASE WHEN old_bar IS NULL THEN 'inserted' WHEN mentioned IS NULL THEN 'kept'
            WHEN old_bar IS DISTINCT FROM struct_pack({_OHLCV_COLUMNS}) THEN 'revised'
            ELSE 'confirmed' END AS outcome
FROM ({CURRENT_QUOTES})
LEFT JOIN (SELECT ticker, quote_date, struct_pack({_OHLCV_COLUMNS}) AS old_bar
           FROM ({_current_quotes_sql(_FIRST_LOAD)})) USING (ticker, quote_date)
LEFT JOIN (SELECT DISTINCT ticker, quote_date, true AS mentioned FROM {_SECOND_LOAD})
     USING (ticker, quote_date)
"""

REFRESH_SIGNAL_TABLE = f"""
SELECT ticker, quote_date,
       CASE WHEN old_signal IS NULL THEN 'insert' WHEN new_signal IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old_signal, new_signal
FROM (SELECT ticker, quote_date, signal AS old_signal FROM ({with_signals(_current_quotes_sql(_FIRST_LOAD))}))
FULL JOIN (SELECT ticker, quote_date, signal AS new_signal FROM ({SCORE_ALL_QUOTES}))
     USING (ticker, quote_date)
WHERE old_signal IS DISTINCT FROM new_signal
"""
