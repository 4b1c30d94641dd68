"""DuckDB reference queries that compute the expected final results of streaming jobs for tests."""

from wardlake.plans.stays_sql import STAYS_CTES

MONTHLY_READMISSIONS = f"""
WITH {STAYS_CTES}
SELECT hospital_id, date_trunc('month', discharged_at)::DATE AS discharge_month, count(*) AS stays,
       count(label) AS labelled, count(*) FILTER (label = 1) AS readmissions, avg(label) AS rate
FROM stays GROUP BY hospital_id, discharge_month"""

WEEKLY_OUTCOMES = f"""
WITH {STAYS_CTES},
predictions AS (SELECT DISTINCT * FROM prediction_log WHERE score BETWEEN 0 AND 1)
SELECT model_version, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS predictions,
       count(label) AS resolved, count(*) FILTER (label = 1) AS readmissions, avg((score - label) ^ 2) AS brier
FROM predictions LEFT JOIN stays USING (encounter_id) GROUP BY model_version, week_start"""
