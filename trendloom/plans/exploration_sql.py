"""DuckDB SQL for the chart and summary queries, written for clarity rather than scale."""

from trendloom.plans.preparation_sql import TRAINING_ROWS

SECTOR_LABEL_COUNTS = f"""
SELECT sector, label, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(*) / sum(count(*)) OVER (PARTITION BY sector) AS share, avg(ret_3m) AS mean_ret_3m
FROM ({TRAINING_ROWS}) GROUP BY sector, label
"""

SECTOR_TOP_RETURNS = f"""
SELECT sector, month_start,
       row_number() OVER (PARTITION BY sector, month_start ORDER BY ret_3m DESC, ticker)::INT
           AS place,
       ticker, trade_date, ret_3m, label
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM ({TRAINING_ROWS})
      QUALIFY row_number() OVER (PARTITION BY sector, ticker, month_start
                                 ORDER BY trade_date DESC, price_id DESC, security_id DESC) = 1)
QUALIFY place <= 5
"""

LATER_LABELS = f"""
SELECT *, lead(label, 63) OVER series AS later_label, lead(trade_date, 63) OVER series AS later_date
FROM ({TRAINING_ROWS})
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date, price_id, security_id)
QUALIFY later_label IS NOT NULL
"""

LABEL_PERSISTENCE = f"""
SELECT label, later_label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM ({LATER_LABELS}) GROUP BY label, later_label
"""

RETURN_BOX_STATS = f"""
WITH returns AS (SELECT label, ret_3m AS x FROM ({TRAINING_ROWS})),
boxes AS (
    SELECT label, count(*) AS n_rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM returns GROUP BY label)
SELECT label, n_rows, q1, q2, q3,
       min(x) FILTER (x BETWEEN low AND high) AS whisker_low,
       max(x) FILTER (x BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (x < low) AS n_low_outliers, count(*) FILTER (x > high) AS n_high_outliers
FROM returns JOIN boxes USING (label) GROUP BY label, n_rows, q1, q2, q3
"""

_RETURNS_AND_BINNING = f"""
returns AS MATERIALIZED (SELECT ret_3m AS v FROM ({TRAINING_ROWS})),
binning AS (
    SELECT count(*) AS n, max(v) - min(v) AS span, stddev_samp(v) * pow(n, -0.2) AS h,
           2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / pow(n, 1 / 3) AS by_spread,
           least(span / (log2(n) + 1), greatest(by_spread, span / (2 * sqrt(n)))) AS trial,
           CASE WHEN span = 0 THEN 1 ELSE ceil(span / trial)::INT END AS k,
           CASE WHEN span = 0 THEN 1 ELSE span / k END AS width,
           CASE WHEN span = 0 THEN min(v) - 0.5 ELSE min(v) END AS low
    FROM returns HAVING n > 0)
"""

RETURN_HISTOGRAM = f"""
WITH {_RETURNS_AND_BINNING},
bins AS (
    SELECT bin_no::INT AS bin_no, low + bin_no * width AS bin_low, bin_low + width AS bin_high
    FROM (SELECT *, unnest(range(k)) AS bin_no FROM binning))
SELECT bins.*, count(v) AS n_rows
FROM bins LEFT JOIN (SELECT v, bin_no FROM returns ASOF JOIN bins ON v >= bin_low) USING (bin_no)
GROUP BY ALL
"""

RETURN_DENSITY = f"""
WITH {_RETURNS_AND_BINNING},
curve AS (
    SELECT point_no::INT AS point_no, x, n * width AS area,
           avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, low + point_no * span / 199 AS x
          FROM binning, range(200) AS points(point_no) WHERE span > 0), returns
    GROUP BY ALL)
SELECT point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density,
       density * area AS expected_count
FROM curve
"""

RETURN_SCATTER_CELLS = f"""
SELECT label, floor(ret_3m * 20)::BIGINT AS x_cell, floor(ret_6m * 20)::BIGINT AS y_cell,
       count(*) AS n_rows
FROM ({TRAINING_ROWS}) GROUP BY ALL
"""
