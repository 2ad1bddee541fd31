"""Independent DuckDB SQL implementations of the workforce queries, used as test oracles."""

_AGE_GROUP = """
CASE WHEN age < 25 THEN '<25' WHEN age BETWEEN 25 AND 33 THEN '25-34'
     WHEN age BETWEEN 35 AND 43 THEN '35-44' WHEN age BETWEEN 45 AND 53 THEN '45-54' ELSE '>54' END
"""

_RATE = """
count(*) AS num_employees, count(*) FILTER (attrition = 'Yes') AS num_employees_quit,
count(*) FILTER (attrition = 'Yes') / count(*) AS attrition_rate
"""

EMPLOYEES_SORTED = """
SELECT *, row_number() OVER (ORDER BY employee_id) AS row_position
FROM general_data ORDER BY employee_id
"""

LEAVER_COUNT = (
    "SELECT count(*) AS num_employees_quit FROM general_data WHERE attrition = 'Yes'"
)

ATTRITION_ODDS = """
SELECT count(*) FILTER (attrition = 'Yes') AS leavers,
       count(*) FILTER (attrition = 'No') AS stayers,
       leavers / nullif(stayers, 0) AS attrition_rate
FROM general_data
"""

LEAVERS_BY_AGE_BAND = f"""
SELECT {_AGE_GROUP} AS age_group, count(*) AS num_employees_quit
FROM general_data WHERE attrition = 'Yes' GROUP BY 1 ORDER BY 1
"""

TOP_EARNERS = """
SELECT * FROM general_data ORDER BY monthly_income DESC NULLS LAST, employee_id LIMIT 10
"""

ATTRITION_BY_TENURE = f"""
SELECT years_at_company, {_RATE} FROM general_data GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ATTRITION_BY_JOB_RATINGS = f"""
SELECT 'Job Satisfaction' AS category, job_satisfaction AS metric, {_RATE}
FROM general_data GROUP BY 2
UNION ALL
SELECT 'Job Involvement', job_involvement, {_RATE} FROM general_data GROUP BY 2
ORDER BY category, metric NULLS LAST
"""

ATTRITION_CUBE = f"""
SELECT grouping(department, age_group, job_satisfaction) AS rolled_up,
       department, age_group, job_satisfaction, {_RATE}, avg(monthly_income) AS mean_income
FROM (SELECT *, {_AGE_GROUP} AS age_group FROM general_data)
GROUP BY CUBE (department, age_group, job_satisfaction)
HAVING count(*) > 0
"""

EMPLOYEE_SURVEY_PROFILES = """
SELECT answers.*, ratings.job_involvement, ratings.performance_rating
FROM employee_survey_data answers JOIN manager_survey_data ratings USING (employee_id)
WHERE employee_id IN (SELECT employee_id FROM general_data)
"""

FIRST_EMPLOYEE_SURVEYS = (
    f"SELECT * FROM ({EMPLOYEE_SURVEY_PROFILES}) WHERE employee_id <= 10"
)

ATTRITION_BY_SURVEY_SCORES = f"""
WITH lowest AS (
    SELECT attrition,
           unnest(['Survey Score', 'Work Life Balance', 'Performance Rating']) AS category,
           unnest([min(survey_score), min(work_life_balance), min(performance_rating)]) AS metric
    FROM general_data
    LEFT JOIN employee_survey_data USING (employee_id)
    LEFT JOIN manager_survey_data USING (employee_id)
    GROUP BY employee_id, attrition
)
SELECT category, metric, {_RATE} FROM lowest GROUP BY category, metric
"""

SURVEY_COVERAGE_CHECK = """
SELECT employee_id, known IS NOT NULL AS is_known, coalesce(answers, 0) AS employee_rows,
       coalesce(ratings, 0) AS manager_rows, coalesce(known * answers * ratings, 0) AS joined_rows
FROM (SELECT employee_id, 1 AS known FROM general_data)
FULL JOIN (SELECT employee_id, count(*) AS answers FROM employee_survey_data GROUP BY 1)
    USING (employee_id)
FULL JOIN (SELECT employee_id, count(*) AS ratings FROM manager_survey_data GROUP BY 1)
    USING (employee_id)
WHERE NOT (is_known AND employee_rows = 1 AND manager_rows = 1)
"""
