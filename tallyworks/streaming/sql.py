"""DuckDB reference queries that compute the streaming jobs' final output from the full input."""

from tallyworks.plans.profit.sql import PRICED_DAYS, STORED_RATES
from tallyworks.plans.sales.sql import ALL_DAILY_TOTALS

ALL_DAILY_PROFIT = f"""
WITH days AS ({ALL_DAILY_TOTALS}), rates AS (
    SELECT *, observed AS unit_profit FROM ({STORED_RATES})
    QUALIFY date = max(date) OVER (PARTITION BY product_id, country_id, month)
)
{PRICED_DAYS}
"""

REPEATED_SHEET_KEYS = """
SELECT sku, month, year, country_id, count(*) AS copies, min(workbook) AS first_workbook,
       max(workbook) AS last_workbook
FROM profit_sheet GROUP BY ALL HAVING count(*) > 1
"""

CLAIM_ORDER_MATCHES = """
SELECT row_no, order_id, sales_channel_id, purchased_date
FROM claim_sheet JOIN market_orders USING (order_id)
WHERE order_id <> '' AND sales_channel_id <> 0
"""
