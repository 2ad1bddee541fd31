"""DuckDB reference SQL for the profit queries, used by the tests as an independent oracle."""

from tallyworks.plans.sales.sql import (
    ALL_DAILY_TOTALS,
    ATTRIBUTABLE_SALES,
    FINITE_SALES,
    MONTHLY_QUANTITY,
)

SHEET_ROWS = """
SELECT workbook, sheet, row_no, sku, month, year, country_id,
       CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
       CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
       CASE WHEN isfinite(profit) AND isfinite(quantity) AND quantity > 0
            THEN profit / quantity END AS unit_profit,
       CASE WHEN month BETWEEN 1 AND 12 AND year BETWEEN 2000 AND 2099
            THEN make_date(year, month, 1) END AS date,
       (SELECT min(id) FROM products WHERE product_sku = sku) AS product_id,
       count(*) OVER (PARTITION BY sku, month, year, country_id) AS copies
FROM profit_sheet
"""

PROFIT_SHEET_DUPLICATE_KEYS = f"""
SELECT workbook, sheet, row_no, sku, month, year, country_id, copies
FROM ({SHEET_ROWS}) WHERE copies > 1
"""

PROFIT_SHEET_UNKNOWN_SKUS = f"""
SELECT sku, count(*) AS sheet_rows, count(DISTINCT workbook) AS workbooks
FROM ({SHEET_ROWS}) WHERE product_id IS NULL GROUP BY sku
"""

PROFIT_SHEET_REJECTS = f"""
SELECT workbook, sheet, row_no, sku, month, year, country_id,
       CASE WHEN copies > 1 THEN 'repeated key' WHEN product_id IS NULL THEN 'unknown sku'
            WHEN date IS NULL THEN 'bad month' WHEN country_id IS NULL THEN 'no country'
       END AS reason
FROM ({SHEET_ROWS}) WHERE reason IS NOT NULL
"""

PROFIT_WORKBOOK_GATE = f"""
WITH own AS (
    SELECT *, count(*) OVER (PARTITION BY workbook, sku, month, year, country_id) AS own_copies
    FROM ({SHEET_ROWS})
)
SELECT workbook, count(*) AS num_rows, count(*) FILTER (own_copies > 1) AS duplicate_rows,
       count(*) FILTER (product_id IS NULL) AS unknown_sku_rows,
       count(*) FILTER (date IS NULL OR country_id IS NULL) AS bad_key_rows,
       duplicate_rows + unknown_sku_rows + bad_key_rows = 0 AS passed
FROM own GROUP BY workbook
"""

ATTACH_PRODUCTS = f"""
SELECT workbook, sheet, row_no, sku, id AS product_id, group_id, brand_id, date, unit_profit
FROM ({SHEET_ROWS}) LEFT JOIN products ON product_sku = sku
"""

# Recursive CTEs that impute nulls in the "series" table with the median of the previous three
# values in each series, including values that were themselves imputed.
_HISTORY = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, country_id ORDER BY date) AS n FROM series
), walk AS (
    SELECT product_id, country_id, n, CAST(NULL AS DOUBLE) AS estimate, observed AS latest,
           CAST(NULL AS DOUBLE) AS older, CAST(NULL AS DOUBLE) AS oldest
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.product_id, s.country_id, s.n, list_median([w.latest, w.older, w.oldest]),
           coalesce(s.observed, list_median([w.latest, w.older, w.oldest])), w.latest, w.older
    FROM walk w JOIN numbered s
      ON s.product_id = w.product_id AND s.country_id = w.country_id AND s.n = w.n + 1
), history AS (
    SELECT numbered.*, estimate, latest AS known
    FROM numbered JOIN walk USING (product_id, country_id, n)
)
"""

# CTEs that add group and brand averages of the "known" column to the "history" table.
_PEERS = """
by_group AS (
    SELECT history.*, brand_id, CASE WHEN group_id IS NOT NULL THEN avg(known)
           OVER (PARTITION BY group_id, country_id, date_trunc('month', date)) END AS group_avg
    FROM history LEFT JOIN products ON id = product_id
), peers AS (
    SELECT *, CASE WHEN brand_id IS NOT NULL THEN avg(coalesce(known, group_avg))
           OVER (PARTITION BY brand_id, country_id, date_trunc('month', date)) END AS brand_avg
    FROM by_group
)
"""

UNIT_PROFIT_BUILD = f"""
WITH RECURSIVE accepted AS (
    SELECT product_id, country_id, date, quantity, unit_profit AS observed FROM ({SHEET_ROWS})
    WHERE copies = 1 AND product_id IS NOT NULL AND country_id IS NOT NULL AND date IS NOT NULL
), months AS (
    SELECT CAST(unnest(generate_series(min(date), DATE '2025-05-01', INTERVAL 1 MONTH)) AS DATE)
           AS date
    FROM accepted
), grid AS (
    SELECT DISTINCT product_id, country_id, unnest((SELECT list(date) FROM months)) AS date
    FROM accepted
), series AS (
    SELECT * FROM accepted FULL JOIN grid USING (product_id, country_id, date)
), {_HISTORY}, {_PEERS}
SELECT product_id, country_id, date, quantity, coalesce(known, group_avg, brand_avg) AS unit_profit,
       CASE WHEN observed IS NOT NULL THEN 'sheet' WHEN known IS NOT NULL THEN 'median'
            WHEN group_avg IS NOT NULL THEN 'group' WHEN brand_avg IS NOT NULL THEN 'brand'
            ELSE 'none' END AS source
FROM peers
"""

UNIT_PROFIT_STORE_UPSERT = f"""
WITH batch AS (
    SELECT date, product_id, country_id, quantity, unit_profit FROM ({UNIT_PROFIT_BUILD})
)
SELECT *, 'kept' AS action
FROM stored_unit_profit ANTI JOIN batch USING (date, product_id, country_id)
UNION ALL
SELECT *, 'updated' FROM batch SEMI JOIN stored_unit_profit USING (date, product_id, country_id)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN stored_unit_profit USING (date, product_id, country_id)
"""

STORED_RATES = """
SELECT product_id, country_id, date, CAST(date_trunc('month', date) AS DATE) AS month,
       CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
       CASE WHEN isfinite(unit_profit) THEN unit_profit END AS observed
FROM stored_unit_profit
"""

FILL_MONTH_GRID = f"""
WITH months AS (
    SELECT generate_series(min(month), DATE '2025-05-01', INTERVAL 1 MONTH) AS starts
    FROM ({STORED_RATES})
), grid AS (
    SELECT DISTINCT product_id, country_id,
           CAST(unnest((SELECT starts FROM months)) AS DATE) AS month
    FROM stored_unit_profit
), filled AS (
    SELECT product_id, country_id, date, quantity, unit_profit, false AS is_added
    FROM stored_unit_profit
    UNION ALL
    SELECT product_id, country_id, month, NULL, NULL, true
    FROM grid ANTI JOIN ({STORED_RATES}) USING (product_id, country_id, month)
)
SELECT product_id, country_id, date, group_id, brand_id, quantity, unit_profit, is_added
FROM filled LEFT JOIN products ON id = product_id
"""

IMPUTE_TRAILING_MEDIAN = f"""
WITH RECURSIVE series AS ({STORED_RATES}), {_HISTORY}
SELECT product_id, country_id, date, known AS unit_profit,
       observed IS NULL AND known IS NOT NULL AS is_filled
FROM history
"""

IMPUTE_BY_HIERARCHY = f"""
WITH history AS (SELECT *, observed AS known FROM ({STORED_RATES})), {_PEERS}
SELECT product_id, country_id, date, group_avg, brand_avg,
       coalesce(known, group_avg, brand_avg) AS unit_profit
FROM peers
"""

IMPUTATION_BACKTEST = f"""
WITH RECURSIVE series AS ({STORED_RATES}), {_HISTORY}
SELECT country_id, month, count(*) AS observed, count(estimate) AS estimated,
       avg(abs(estimate - history.observed)) AS mean_abs_error,
       median(abs(estimate - history.observed)) AS median_abs_error
FROM history WHERE history.observed IS NOT NULL
GROUP BY country_id, month
"""

UNIT_PROFIT_TRENDS = f"""
WITH points AS (
    SELECT *, date_diff('month', DATE '2025-06-01', month) AS x FROM ({STORED_RATES})
    WHERE observed IS NOT NULL AND date <= DATE '2025-05-20'
), lines AS (
    SELECT product_id, country_id, count(*) AS points,
           CASE WHEN min(x) < max(x) THEN covar_pop(observed, x) / var_pop(x) END AS rise,
           avg(observed) - coalesce(rise, 0) * avg(x) AS level
    FROM points GROUP BY product_id, country_id
)
SELECT product_id, country_id, points, CASE WHEN abs(rise) <= 1e-9 THEN 0 ELSE rise END AS slope,
       CASE WHEN abs(level) <= 1e-9 THEN 0 ELSE level END AS next_unit_profit
FROM lines
"""

_DAMPED = """
CASE WHEN unit_profit > 300 AND sold > base
     THEN CASE WHEN sold / nullif(base, 0) > 0
               THEN unit_profit * (1 + ln(sold / base)) / (sold / base) END
     ELSE unit_profit END
"""

DAMP_OUTLIERS = f"""
WITH rates AS (
    SELECT product_id, country_id, month, coalesce(quantity, 0) AS base, observed AS unit_profit
    FROM ({STORED_RATES})
    QUALIFY date = max(date) OVER (PARTITION BY product_id, country_id, month)
)
SELECT product_id, country_id, month, base, sold, unit_profit,
       coalesce(unit_profit > 300 AND sold > base, false) AS is_outlier,
       {_DAMPED} AS damped_unit_profit
FROM rates LEFT JOIN ({MONTHLY_QUANTITY}) USING (product_id, country_id, month)
"""

# Builds the dashboard rows by joining daily totals ("days") to monthly unit profit ("rates").
PRICED_DAYS = f"""
SELECT product_id, CAST(trunc(quantity) AS BIGINT) AS quantity, revenue, quantity_fc, revenue_fc,
       profit_fc, country_id, strftime(date, '%Y-%m-%d') AS date,
       coalesce(usable.quantity * {_DAMPED}, 0) AS profit,
       product_id || '_' || country_id || '_' || strftime(usable.date, '%Y%m%d') AS id
FROM (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
           sum(quantity) OVER (PARTITION BY product_id, country_id, month) AS sold
    FROM days WHERE product_id IS NOT NULL AND country_id IS NOT NULL AND quantity IS NOT NULL
) usable
LEFT JOIN (
    SELECT product_id, country_id, month, coalesce(quantity, 0) AS base, unit_profit FROM rates
) USING (product_id, country_id, month)
"""

SALES_PROFIT_BACKFILL = f"""
WITH rates AS (SELECT *, date AS month FROM ({UNIT_PROFIT_BUILD})), days AS (
    SELECT * FROM ({ALL_DAILY_TOTALS})
    WHERE date BETWEEN (SELECT min(month) FROM rates) AND DATE '2025-05-20'
)
{PRICED_DAYS}
"""

SALES_PROFIT_REFRESH = f"""
WITH rates AS (
    SELECT *, observed AS unit_profit FROM ({STORED_RATES})
    WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-20'
    QUALIFY date = max(date) OVER (PARTITION BY product_id, country_id)
), days AS (
    SELECT * FROM ({ALL_DAILY_TOTALS}) WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-20'
)
{PRICED_DAYS}
"""

BACKFILL_THEN_REFRESH = f"""
WITH early_sales AS (
    SELECT * FROM sales_dashboard
    WHERE loaded_at < TIMESTAMP '2025-05-11' AND report_date <= DATE '2025-05-10'
), backfilled AS (
    WITH sales_dashboard AS (SELECT * FROM early_sales) SELECT * FROM ({SALES_PROFIT_BACKFILL})
), refreshed AS ({SALES_PROFIT_REFRESH})
SELECT *, 'kept' AS action FROM backfilled ANTI JOIN refreshed USING (id)
UNION ALL SELECT *, 'updated' FROM refreshed SEMI JOIN backfilled USING (id)
UNION ALL SELECT *, 'inserted' FROM refreshed ANTI JOIN backfilled USING (id)
"""

REJECTED_SALES_DAYS = f"""
WITH days AS (
    SELECT product_id, country_id, report_date AS date,
           sum(COLUMNS('^(quantity|revenue|profit)'))
    FROM ({FINITE_SALES}) WHERE coalesce(report_date <= DATE '2025-05-20', true) GROUP BY ALL
)
SELECT *, CASE WHEN date IS NULL THEN 'no date' WHEN product_id IS NULL THEN 'no product'
               WHEN country_id IS NULL THEN 'no country' WHEN quantity IS NULL THEN 'no quantity'
          END AS reason
FROM days WHERE reason IS NOT NULL
"""

PROFIT_BY_FILL_SOURCE = f"""
WITH backfilled AS (
    SELECT *, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month
    FROM ({SALES_PROFIT_BACKFILL})
), sources AS (SELECT product_id, country_id, date AS month, source FROM ({UNIT_PROFIT_BUILD}))
SELECT country_id, month, coalesce(source, 'no series') AS source, count(*) AS product_days,
       count(DISTINCT product_id) AS products, sum(revenue) AS revenue, sum(profit) AS profit
FROM backfilled LEFT JOIN sources USING (product_id, country_id, month)
GROUP BY ALL
"""

TOP_PRODUCTS_BY_PROFIT = f"""
SELECT country_id, month,
       row_number() OVER (PARTITION BY country_id, month ORDER BY profit DESC, product_id) AS place,
       product_id, sold, profit
FROM (SELECT *, sold * damped_unit_profit AS profit FROM ({DAMP_OUTLIERS}))
WHERE profit IS NOT NULL
QUALIFY place <= 10
"""

BRAND_PROFIT_VS_FORECAST = f"""
WITH sums AS (
    SELECT month,
           ['group', 'brand', NULL, 'total'][grouping(brand_id, group_id) + 1] AS grain,
           brand_id, group_id, coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(revenue_fc), 0) AS revenue_fc,
           coalesce(sum(quantity * damped_unit_profit), 0) AS profit,
           coalesce(sum(profit_fc), 0) AS profit_fc
    FROM ({ATTRIBUTABLE_SALES})
    LEFT JOIN ({DAMP_OUTLIERS}) USING (product_id, country_id, month)
    LEFT JOIN products ON id = product_id
    WHERE report_date <= DATE '2025-05-20'
    GROUP BY month, ROLLUP (brand_id, group_id)
)
SELECT *, CASE WHEN profit_fc > 0.005 THEN profit / profit_fc END AS attainment FROM sums
"""

UNPRICED_SALES = f"""
SELECT product_id, country_id, month,
       CASE WHEN id IS NULL THEN 'unknown product' WHEN is_outlier IS NULL THEN 'no rate'
            WHEN is_outlier THEN 'damped away' ELSE 'null rate' END AS cause,
       count(*) AS num_rows, sum(quantity) AS quantity, coalesce(sum(revenue), 0) AS revenue
FROM ({ATTRIBUTABLE_SALES})
LEFT JOIN ({DAMP_OUTLIERS}) USING (product_id, country_id, month)
LEFT JOIN products ON id = product_id
WHERE quantity IS NOT NULL AND damped_unit_profit IS NULL
GROUP BY ALL
"""

SHEET_SALES_RECONCILIATION = f"""
WITH both_sides AS (
    SELECT product_id, country_id, date AS month, quantity, revenue, 'sheet' AS side
    FROM ({SHEET_ROWS})
    WHERE product_id IS NOT NULL AND country_id IS NOT NULL AND date IS NOT NULL
    UNION ALL
    SELECT product_id, country_id, month, quantity, revenue, 'sales' FROM ({ATTRIBUTABLE_SALES})
)
SELECT product_id, country_id, month,
       sum(coalesce(quantity, 0)) FILTER (side = 'sheet') AS sheet_quantity,
       sum(coalesce(revenue, 0)) FILTER (side = 'sheet') AS sheet_revenue,
       sum(coalesce(quantity, 0)) FILTER (side = 'sales') AS sold_quantity,
       sum(coalesce(revenue, 0)) FILTER (side = 'sales') AS sold_revenue,
       CASE WHEN count(DISTINCT side) = 2 THEN 'both' ELSE min(side) END AS found_in
FROM both_sides GROUP BY product_id, country_id, month
"""
