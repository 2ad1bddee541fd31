"""Independent DuckDB reference queries that the tests compare the claims results against."""

_AMOUNT = r"""
CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) ELSE 0 END
"""

CLAIMS_CLEAN = rf"""
WITH split AS (
    SELECT *,
           regexp_extract(
               claim_date, '^ *(\d\d\d\d)-(\d\d?)-(\d\d?)(?: (\d\d?):(\d\d?):(\d\d?))? *$',
               ['y', 'm', 'd', 'hh', 'mm', 'ss']) AS iso,
           regexp_extract(claim_date, '^ *(\d\d?)/(\d\d?)/(\d\d\d\d) *$', ['m', 'd', 'y']) AS us
    FROM claim_sheet
), dated AS (
    SELECT *,
           TRY(make_date(TRY_CAST(iso.y || us.y AS INT), TRY_CAST(iso.m || us.m AS INT),
                         TRY_CAST(iso.d || us.d AS INT))) AS day,
           coalesce(TRY_CAST(iso.hh AS INT) < 24 AND TRY_CAST(iso.mm AS INT) < 60
                    AND TRY_CAST(iso.ss AS INT) < 60, true) AS time_is_real
    FROM split
)
SELECT row_no, nullif(order_id, '') AS order_id,
       CASE WHEN time_is_real AND year(day) > 0 THEN CAST(day AS VARCHAR) END AS claim_date,
       {_AMOUNT.format("case_amount")} AS case_amount, nullif(cashflow_type, '') AS cashflow_type,
       {_AMOUNT.format("claim_amount")} AS claim_amount, nullif(reason, '') AS reason,
       CAST(CASE sub_claim_type WHEN 'Damaged Item' THEN 1 WHEN 'Missing Item' THEN 2 ELSE 0 END
            AS BIGINT) AS sub_claim_type_id
FROM dated
"""

MATCHED_CLAIMS = f"""
SELECT claims.*, sales_channel_id,
       coalesce(strftime(purchased_date, '%Y-%m-%d'), 'null') AS purchased_date,
       order_id || '_' || sub_claim_type_id AS id
FROM ({CLAIMS_CLEAN}) claims JOIN market_orders USING (order_id)
WHERE sales_channel_id <> 0
"""

FIRST_VERSIONS = f"""
SELECT * FROM ({MATCHED_CLAIMS})
QUALIFY row_no = min(row_no)
    OVER (PARTITION BY id, claim_date, case_amount, cashflow_type, claim_amount, reason)
"""

CURRENT_CLAIMS = f"""
SELECT * EXCLUDE (row_no) FROM ({FIRST_VERSIONS})
QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
"""

CLAIMS_RECLASSIFY = rf"""
WITH typed AS (
    SELECT row_no,
           regexp_extract(claim_date, '^ *(\d\d\d\d)/(\d\d?)/(\d\d?) *$', ['y', 'm', 'd']) AS a,
           regexp_extract(claim_date, '^ *(\d\d?)/(\d\d?)/(\d\d\d\d) *$', ['d', 'm', 'y']) AS b,
           CAST(coalesce(list_position(['Damaged Item', 'Missing Item', 'Late Handover',
                                        'Fee Dispute', 'Wrong Weight'], sub_claim_type), 0)
                AS BIGINT) AS type_id
    FROM claim_sheet
), dated AS (
    SELECT *, TRY(make_date(nullif(TRY_CAST(a.y || b.y AS INT), 0), TRY_CAST(a.m || b.m AS INT),
                            TRY_CAST(a.d || b.d AS INT))) AS day
    FROM typed
), entries AS (
    SELECT claims.* REPLACE (coalesce(claim_date, CAST(day AS VARCHAR)) AS claim_date,
                             type_id AS sub_claim_type_id, order_id || '_' || type_id AS id)
    FROM ({MATCHED_CLAIMS}) claims JOIN dated USING (row_no)
), versions AS (
    SELECT * EXCLUDE (row_no), min(row_no) AS first_row FROM entries GROUP BY ALL
), migrated AS (
    SELECT * EXCLUDE (first_row) FROM versions
    QUALIFY first_row = max(first_row) OVER (PARTITION BY id)
), loaded AS ({CURRENT_CLAIMS})
SELECT *, 'unchanged' AS action FROM (FROM migrated INTERSECT FROM loaded)
UNION ALL SELECT *, 'updated' FROM (FROM migrated EXCEPT FROM loaded) SEMI JOIN loaded USING (id)
UNION ALL SELECT *, 'inserted' FROM migrated ANTI JOIN loaded USING (id)
UNION ALL SELECT *, 'deleted' FROM loaded ANTI JOIN migrated USING (id)
"""

CLAIMS_CORRECTION_UPSERT = f"""
SELECT order_id, claim_date, case_amount, cashflow_type,
       last_value(claim_amount) OVER entries AS claim_amount,
       last_value(reason) OVER entries AS reason,
       sub_claim_type_id, sales_channel_id, purchased_date, id,
       count(*) OVER entries - 1 AS corrections
FROM ({MATCHED_CLAIMS})
WINDOW entries AS
    (PARTITION BY id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_no = min(row_no) OVER entries
"""

CLAIMS_ROW_OUTCOMES = f"""
WITH firsts AS ({FIRST_VERSIONS}), winners AS (
    SELECT order_id, sub_claim_type_id, max(row_no) AS loaded_row_no FROM firsts GROUP BY ALL
)
SELECT row_no,
       CASE WHEN order_id IS NULL THEN 'no order id'
            WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'unknown order'
            WHEN loaded_row_no IS NULL THEN 'no channel'
            WHEN row_no NOT IN (SELECT row_no FROM firsts) THEN 'duplicate'
            WHEN row_no <> loaded_row_no THEN 'overwritten' ELSE 'loaded' END AS outcome,
       loaded_row_no, claim_date IS NULL AS bad_date, sub_claim_type_id = 0 AS unmapped_type
FROM ({CLAIMS_CLEAN}) LEFT JOIN winners USING (order_id, sub_claim_type_id)
"""

CLAIM_RATE_BY_CHANNEL = f"""
SELECT o.sales_channel_id, CAST(date_trunc('month', o.purchased_date) AS DATE) AS purchase_month,
       count(DISTINCT o.order_id) AS num_orders, count(DISTINCT c.order_id) AS claimed_orders,
       count(c.id) AS num_claims, coalesce(sum(c.claim_amount), 0) AS claim_amount,
       claimed_orders / num_orders AS claim_rate
FROM market_orders o LEFT JOIN ({CURRENT_CLAIMS}) c ON c.order_id = o.order_id
WHERE o.sales_channel_id <> 0
GROUP BY 1, 2
"""

CLAIM_RECOVERY_BY_TYPE = f"""
SELECT CAST(date_trunc('month', CAST(claim_date AS DATE)) AS DATE) AS claim_month,
       sub_claim_type_id, cashflow_type, count(*) AS num_claims, sum(case_amount) AS case_amount,
       sum(claim_amount) AS claim_amount,
       CASE WHEN abs(sum(case_amount)) > 0.005 THEN sum(claim_amount) / sum(case_amount) END
           AS recovery_rate
FROM ({CURRENT_CLAIMS})
GROUP BY 1, 2, 3
"""

CLAIM_DELAY_PERCENTILES = f"""
WITH delays AS (
    SELECT *, CAST(claim_date AS DATE) - TRY_CAST(purchased_date AS DATE) AS days
    FROM ({CURRENT_CLAIMS})
), listed AS (
    SELECT sales_channel_id, sub_claim_type_id, count(*) FILTER (days >= 0) AS num_claims,
           count(*) FILTER (days < 0) AS before_purchase, avg(days) FILTER (days >= 0) AS mean_days,
           list(days ORDER BY days) FILTER (days >= 0) AS ascending
    FROM delays WHERE days IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (ascending), ascending[(num_claims + 1) // 2] AS median_days,
       ascending[(9 * num_claims + 9) // 10] AS p90_days
FROM listed
"""
