"""DuckDB reference SQL for the sales queries, used by the tests as an independent oracle."""

FINITE_SALES = """
SELECT product_id, country_id, report_date, loaded_at,
       CAST(date_trunc('month', report_date) AS DATE) AS month,
       CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
       CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
       CASE WHEN isfinite(quantity_fc) THEN quantity_fc END AS quantity_fc,
       CASE WHEN isfinite(revenue_fc) THEN revenue_fc END AS revenue_fc,
       CASE WHEN isfinite(profit_fc) THEN profit_fc END AS profit_fc
FROM sales_dashboard
"""

ATTRIBUTABLE_SALES = f"""
SELECT * FROM ({FINITE_SALES})
WHERE product_id IS NOT NULL AND country_id IS NOT NULL AND report_date IS NOT NULL
"""

ALL_DAILY_TOTALS = f"""
SELECT product_id, country_id, report_date AS date, sum(quantity) AS quantity,
       sum(revenue) AS revenue, sum(quantity_fc) AS quantity_fc, sum(revenue_fc) AS revenue_fc,
       sum(profit_fc) AS profit_fc, count(*) AS num_rows, max(loaded_at) AS last_loaded_at
FROM ({FINITE_SALES})
WHERE report_date IS NOT NULL
GROUP BY ALL
"""

DAILY_SALES = f"""
SELECT * EXCLUDE (num_rows, last_loaded_at) FROM ({ALL_DAILY_TOTALS})
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-05-20'
"""

MONTHLY_QUANTITY = f"""
SELECT product_id, country_id, month, coalesce(sum(quantity), 0) AS sold
FROM ({ATTRIBUTABLE_SALES})
GROUP BY ALL
"""

FORECAST_ACCURACY = f"""
SELECT product_id, country_id, count(*) AS num_days, sum(quantity) AS actual,
       sum(quantity_fc) AS forecast,
       sum(abs(quantity - quantity_fc)) / nullif(sum(abs(quantity)), 0) AS weighted_error,
       CASE WHEN sum(quantity) > 0 THEN sum(quantity_fc) / sum(quantity) END AS bias
FROM ({ALL_DAILY_TOTALS})
WHERE product_id IS NOT NULL AND country_id IS NOT NULL
  AND quantity IS NOT NULL AND quantity_fc IS NOT NULL
GROUP BY product_id, country_id
"""

MONTH_TO_DATE_PACING = f"""
WITH days AS (
    SELECT product_id, country_id, month, report_date AS date,
           coalesce(sum(revenue), 0) AS revenue, coalesce(sum(revenue_fc), 0) AS revenue_fc
    FROM ({ATTRIBUTABLE_SALES})
    GROUP BY ALL
), running AS (
    SELECT product_id, country_id, today.date,
           sum(other.revenue) FILTER (other.date <= today.date) AS revenue_mtd,
           sum(other.revenue_fc) FILTER (other.date <= today.date) AS revenue_fc_mtd,
           sum(other.revenue_fc) AS revenue_fc_month
    FROM days today JOIN days other USING (product_id, country_id, month)
    WHERE today.date <= DATE '2025-05-20'
    GROUP BY ALL
)
SELECT *, CASE WHEN revenue_fc_mtd > 0.005 THEN revenue_mtd / revenue_fc_mtd END AS pace
FROM running
"""

LATE_SALES_RESTATEMENT = f"""
WITH flagged AS (
    SELECT *, date_trunc('month', loaded_at) > month AS late FROM ({ATTRIBUTABLE_SALES})
)
SELECT product_id, country_id, month, count(*) FILTER (late) AS late_rows,
       count(DISTINCT report_date) FILTER (late) AS late_days,
       coalesce(sum(revenue) FILTER (late), 0) AS late_revenue,
       coalesce(sum(revenue) FILTER (NOT late), 0) AS on_time_revenue,
       max(CAST(loaded_at AS DATE) - report_date) FILTER (late) AS max_delay_days
FROM flagged
GROUP BY product_id, country_id, month
HAVING bool_or(late)
"""
