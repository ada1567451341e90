"""DuckDB SQL for the request queries, written for clarity rather than scale."""

from itertools import pairwise

from trendloom.plans.quotes_sql import CURRENT_QUOTES, with_indicators, with_signals

_PARSED_REQUESTS = """
SELECT request_id, form_kind,
       coalesce(start_date, make_timestamp(epoch_us(submitted_at))::DATE - 365) AS range_start,
       coalesce(end_date, make_timestamp(epoch_us(submitted_at))::DATE) AS range_end,
       CASE WHEN form_kind = 'index' THEN ['^NYA']
            ELSE [trim(piece, ' ') FOR piece IN string_split(coalesce(tickers, ''), ',')
                  IF trim(piece, ' ') <> ''] END AS entries,
       len(entries)::INT AS n_entries
FROM form_requests
"""

_ENTRIES = f"""
SELECT *, (generate_subscripts(entries, 1) - 1)::INT AS entry_no, unnest(entries) AS ticker
FROM ({_PARSED_REQUESTS})
"""

_ENTRY_QUOTES = f"""
FROM ({_ENTRIES}) JOIN ({CURRENT_QUOTES}) USING (ticker)
WHERE quote_date >= range_start AND quote_date < range_end
"""

REQUEST_VALIDATION = f"""
WITH findings AS (
    SELECT request_id,
           list(ticker ORDER BY entry_no)
               FILTER (NOT is_known AND list_position(entries, ticker) = entry_no + 1) AS unknown,
           bool_and(has_data) AS all_have_data
    FROM (SELECT *, ticker IN (SELECT ticker FROM quotes) AS is_known,
                 EXISTS (FROM quotes WHERE quotes.ticker = entry.ticker
                         AND quote_date >= range_start AND quote_date < range_end) AS has_data
          FROM ({_ENTRIES}) AS entry)
    GROUP BY request_id)
SELECT request_id, range_start, range_end, n_entries, coalesce(unknown, []) AS unknown_tickers,
       CASE WHEN form_kind NOT IN ('index', 'basket', 'signals') THEN 'unknown_form'
            WHEN range_start >= range_end THEN 'empty_range'
            WHEN n_entries = 0 THEN 'no_tickers'
            WHEN len(unknown) > 0 THEN 'unknown_ticker'
            WHEN NOT all_have_data THEN 'no_data' ELSE 'ok' END AS status
FROM ({_PARSED_REQUESTS}) LEFT JOIN findings USING (request_id)
"""

INDEX_CLOSE = f"""
SELECT request_id, quote_date, close_price FROM ({_ENTRY_QUOTES}) WHERE form_kind = 'index'
"""

WATCHLIST_QUOTES = f"""
SELECT request_id, entry_no, quote_date, ticker, close_price, adj_close
FROM ({_ENTRY_QUOTES}) WHERE form_kind IN ('basket', 'signals')
"""

BASKET_TOTALS = f"""
SELECT request_id, quote_date, n_entries, count(close_price)::INT AS n_priced,
       CASE WHEN n_priced = n_entries THEN sum(close_price) END AS basket_close
FROM ({_ENTRY_QUOTES}) WHERE form_kind = 'basket'
GROUP BY request_id, quote_date, n_entries HAVING bool_or(entry_no = 0)
"""

BASKET_CLOSE = (
    f"SELECT request_id, quote_date, n_entries, basket_close FROM ({BASKET_TOTALS})"
)

_ROUNDED_TOTALS = f"SELECT *, round(basket_close, 6) AS total FROM ({BASKET_CLOSE})"

BASKET_INDICATORS = f"""
SELECT request_id, quote_date, total, ret_1d, moving_avg, volatility
FROM ({with_indicators(_ROUNDED_TOTALS, "request_id", "total")})
"""

BASKET_VERSUS_INDEX = f"""
SELECT request_id, quote_date, basket_close / first(basket_close) OVER days AS basket_growth,
       close_price / first(close_price) OVER days AS index_growth,
       basket_growth / index_growth AS relative_growth
FROM ({BASKET_CLOSE}) JOIN ({CURRENT_QUOTES}) USING (quote_date)
WHERE ticker = '^NYA' AND basket_close > 0 AND close_price > 0
WINDOW days AS (PARTITION BY request_id ORDER BY quote_date)
"""

_QUOTES_TO_SCORE = f"""
SELECT DISTINCT * EXCLUDE (entry_no, entries) FROM ({_ENTRY_QUOTES}) WHERE form_kind = 'signals'
"""

GENERATE_SIGNALS = f"""
SELECT request_id, ticker, quote_date, ret_1d, moving_avg, volatility, signal
FROM ({with_signals(_QUOTES_TO_SCORE, "request_id, ticker")})
"""

SIGNAL_RECORDS = f"""
SELECT request_id, ticker, count(signal)::INT AS n_signals,
       coalesce(list({{'date': strftime(quote_date, '%Y-%m-%d'), 'signal': signal}}
                     ORDER BY quote_date) FILTER (signal IS NOT NULL), []) AS records
FROM (SELECT DISTINCT request_id, ticker FROM ({_ENTRIES}) WHERE form_kind = 'signals')
LEFT JOIN ({GENERATE_SIGNALS}) USING (request_id, ticker)
GROUP BY request_id, ticker
"""

FORM_ANSWERS = f"""
SELECT request_id, '^NYA' AS series, quote_date, 'index' AS form_kind, close_price AS amount,
       NULL::VARCHAR AS signal
FROM ({INDEX_CLOSE})
UNION ALL SELECT request_id, 'basket', quote_date, 'basket', basket_close, NULL
FROM ({BASKET_CLOSE})
UNION ALL SELECT request_id, ticker, quote_date, 'signals', NULL, signal FROM ({GENERATE_SIGNALS})
"""

_RUN_BOUNDS = ["-infinity", "2023-12-01 00:00:00+00", "2024-01-01 00:00:00+00"]
_RUN_BOUNDS += ["2024-02-01 00:00:00+00", "infinity"]

RUN_SCHEDULED_UPDATE = " UNION ALL ".join(
    f"""(
    WITH quotes AS (FROM main.quotes WHERE fetched_at < TIMESTAMPTZ '{end}'),
    form_requests AS (
        FROM main.form_requests
        WHERE submitted_at >= TIMESTAMPTZ '{start}' AND submitted_at < TIMESTAMPTZ '{end}')
    SELECT request_id, series, quote_date, {run_no} AS run_no, form_kind, amount, signal
    FROM ({FORM_ANSWERS}))"""
    for run_no, (start, end) in enumerate(pairwise(_RUN_BOUNDS), start=1)
)
