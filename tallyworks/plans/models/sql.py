"""DuckDB reference queries for least squares, using the closed-form solution for two features."""

_PRICED_HOUSES = """
SELECT *, (house_id % 5 + 5) % 5 AS fold FROM houses
WHERE sqft IS NOT NULL AND year_built IS NOT NULL AND isfinite(price)
"""

_FIT = """
var_pop(sqft) * var_pop(year_built) - covar_pop(sqft, year_built) ** 2 AS determinant,
CASE WHEN determinant > 1e-12 * var_pop(sqft) * var_pop(year_built) THEN determinant END AS divisor,
(covar_pop(price, sqft) * var_pop(year_built)
    - covar_pop(price, year_built) * covar_pop(sqft, year_built)) / divisor AS coef_sqft,
(covar_pop(price, year_built) * var_pop(sqft)
    - covar_pop(price, sqft) * covar_pop(sqft, year_built)) / divisor AS coef_year_built,
avg(price) - coef_sqft * avg(sqft) - coef_year_built * avg(year_built) AS intercept
"""

HOUSE_PRICE_SCORING = f"""
WITH fit AS (SELECT {_FIT} FROM ({_PRICED_HOUSES}))
SELECT house_id, sqft, year_built,
       (SELECT intercept + coef_sqft * sqft + coef_year_built * year_built FROM fit)
           AS predicted_price
FROM houses WHERE price IS NULL OR NOT isfinite(price)
"""

HOUSE_PRICE_CROSS_VALIDATION = f"""
WITH priced AS ({_PRICED_HOUSES}), fits AS (
    SELECT trains AS fold, count(*) AS n_train, {_FIT}
    FROM (SELECT *, (fold + unnest([1, 2, 3, 4])) % 5 AS trains FROM priced)
    GROUP BY trains
)
SELECT fold, coalesce(n_train, 0) AS n_train, count(*) AS n_test, coef_sqft, coef_year_built,
       intercept,
       avg((intercept + coef_sqft * sqft + coef_year_built * year_built - price) ** 2) AS test_mse
FROM priced LEFT JOIN fits USING (fold)
GROUP BY ALL
"""
