"""DuckDB reference queries used by the tests to verify the exploratory reports."""

from collections.abc import Iterable

from wardlake.plans.stays_sql import CARE_EPISODES, STAY_FEATURES, STAYS_CTES
from wardlake.schemas import CODE_COLUMNS, COUNT_COLUMNS, DRUG_COLUMNS, TEXT_COLUMNS

_RATE_AGGREGATES = (
    "count(*) AS stays, sum(label)::BIGINT AS readmissions, avg(label) AS rate"
)


def unpivot_sql(
    table: str, id_columns: str, value_columns: Iterable[str], sql_type: str = "VARCHAR"
) -> str:
    """Build SQL that unpivots ``value_columns`` into rows of ``column_name`` and ``v``, preserving nulls."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS column_name, {name}::{sql_type} AS v FROM {table}"
        for name in value_columns
    )


TEXT_PROFILES = f"""
WITH {STAYS_CTES},
cells AS ({unpivot_sql("stays", "encounter_id", TEXT_COLUMNS)}),
commonest AS (
    SELECT column_name, v AS top_value, count(*) AS top_count FROM cells WHERE v IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1)
SELECT column_name, count(*) AS stays, count(*) - count(v) AS missing, missing / count(*) AS missing_share,
       count(DISTINCT v) AS distinct_values, top_value, top_count, max(length(v))::INT AS max_length
FROM cells LEFT JOIN commonest USING (column_name) GROUP BY column_name, top_value, top_count"""

COUNT_SUMMARIES = f"""
WITH {STAYS_CTES},
cells AS ({unpivot_sql("stays", "label", COUNT_COLUMNS, "INT")}),
groups AS (
    SELECT column_name, label, count(v) AS n, count(*) - count(v) AS missing, avg(v) AS mean,
           stddev_samp(v) AS stddev, list(v ORDER BY v) FILTER (v IS NOT NULL) AS sorted
    FROM cells GROUP BY column_name, label)
SELECT * EXCLUDE (sorted), sorted[1] AS min_value, sorted[(n + 3) // 4] AS q1, sorted[(n + 1) // 2] AS median,
       sorted[(3 * n + 3) // 4] AS q3, sorted[n] AS max_value
FROM groups"""

COUNT_CORRELATIONS = f"""
WITH {STAYS_CTES},
cells AS ({unpivot_sql("stays", "encounter_id", [*COUNT_COLUMNS, "label"], "INT")})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n,
       nullif(corr(a.v, b.v), 'nan'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.encounter_id = b.encounter_id AND a.column_name < b.column_name GROUP BY 1, 2"""

_DRIFT_COLUMNS = [
    "age",
    "race",
    "gender",
    "payer_code",
    "medical_specialty",
    "a1c_result",
    "insulin",
    *CODE_COLUMNS,
]

INPUT_DRIFT = f"""
WITH {STAYS_CTES},
cells AS ({unpivot_sql("stays", "admitted_at", _DRIFT_COLUMNS)}),
months AS (
    SELECT DISTINCT date_trunc('month', admitted_at)::DATE AS admission_month
    FROM stays WHERE admitted_at >= '2024-01-01'),
counts AS (
    SELECT admission_month, column_name, count(*) FILTER (admitted_at >= '2024-01-01') AS m, count(*) - m AS b
    FROM months JOIN cells ON admitted_at < '2024-01-01' OR date_trunc('month', admitted_at) = admission_month
    GROUP BY admission_month, column_name, v),
shares AS (
    SELECT *, (m + 1) / sum(m + 1) OVER w AS p, (b + 1) / sum(b + 1) OVER w AS q
    FROM counts WINDOW w AS (PARTITION BY admission_month, column_name))
SELECT admission_month, column_name, sum(m)::BIGINT AS stays, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY admission_month, column_name"""

_CATEGORY_COLUMNS = [
    *DRUG_COLUMNS,
    *CODE_COLUMNS,
    *(
        "payer_code",
        "medical_specialty",
        "weight",
        "max_glu_serum",
        "a1c_result",
        "med_change",
        "diabetes_med",
    ),
]

RATES_BY_CATEGORY = f"""
WITH {STAYS_CTES},
cells AS ({unpivot_sql("stays", "label", _CATEGORY_COLUMNS)})
SELECT column_name, v AS category, {_RATE_AGGREGATES}, avg(label) / nullif((SELECT avg(label) FROM stays), 0) AS lift
FROM cells WHERE label IS NOT NULL GROUP BY column_name, v"""

RATES_BY_DEMOGRAPHICS = f"""
WITH {STAYS_CTES}
SELECT ['race,gender,age', 'race,gender', 'race,age', 'race', 'gender,age', 'gender', 'age', '']
           [grouping(race, gender, age) + 1] AS grouped_by,
       race, gender, age, count(*) AS stays, count(DISTINCT patient_nbr) AS patients,
       sum(label)::BIGINT AS readmissions, avg(label) AS rate
FROM stays WHERE label IS NOT NULL GROUP BY CUBE (race, gender, age) HAVING count(*) > 0"""

RATES_BY_DIAGNOSIS = f"""
WITH {STAYS_CTES},
cut AS (
    SELECT DISTINCT encounter_id, label, split_part(unnest([diag_1, diag_2, diag_3]), '.', 1) AS code
    FROM stays WHERE label IS NOT NULL),
codes AS (SELECT * FROM cut WHERE code NOT IN ('', '?'))
SELECT code AS diagnosis, NULL::VARCHAR AS second_diagnosis, {_RATE_AGGREGATES} FROM codes GROUP BY code
UNION ALL
SELECT a.code, b.code, {_RATE_AGGREGATES}
FROM codes a JOIN codes b USING (encounter_id, label) WHERE a.code < b.code GROUP BY a.code, b.code"""

RATES_BY_HOSPITAL = f"""
WITH {STAYS_CTES},
rated AS (
    SELECT hospital_id, label, avg(label) OVER (
        PARTITION BY age, admission_type_id, IF(number_inpatient > 2, 2, number_inpatient)) AS stratum_rate
    FROM stays WHERE label IS NOT NULL AND hospital_id IS NOT NULL)
SELECT hospital_id, {_RATE_AGGREGATES}, sum(stratum_rate) AS expected, readmissions / nullif(expected, 0) AS ratio
FROM rated GROUP BY hospital_id"""

FREQUENT_DRUG_SETS = f"""
WITH RECURSIVE {STAYS_CTES},
taken AS (FROM ({unpivot_sql("stays", "encounter_id, label", DRUG_COLUMNS)}) WHERE v IN ('steady', 'up', 'down')),
sets(encounter_id, label, drugs, last_drug, set_size) AS (
    SELECT encounter_id, label, column_name, column_name, 1 FROM taken
    UNION ALL
    SELECT s.encounter_id, s.label, drugs || '+' || column_name, column_name, set_size + 1
    FROM sets s JOIN taken t ON t.encounter_id = s.encounter_id AND column_name > last_drug)
SELECT drugs, set_size, count(*) AS stays, count(*) / (SELECT count(*) FROM latest) AS support, avg(label) AS rate
FROM sets GROUP BY drugs, set_size HAVING count(*) * 1000 >= (SELECT count(*) FROM latest)"""

EXACT_DISTINCT_PATIENTS = f"""
WITH {STAYS_CTES}
SELECT hospital_id, year(admitted_at)::INT AS admission_year, count(*) AS stays,
       count(DISTINCT patient_nbr) AS patients
FROM latest WHERE hospital_id IS NOT NULL AND admitted_at IS NOT NULL
GROUP BY CUBE (hospital_id, admission_year)"""

A1C_ODDS_RATIOS = f"""
WITH {STAYS_CTES},
cells AS (
    SELECT diagnosis_group, count(*) AS n,
           count(*) FILTER (a1c_tested AND s.label = 1) AS a, count(*) FILTER (a1c_tested AND s.label = 0) AS b,
           count(*) FILTER (NOT a1c_tested AND s.label = 1) AS c, n - a - b - c AS d
    FROM stays s JOIN ({STAY_FEATURES}) USING (encounter_id) WHERE s.label IS NOT NULL
    GROUP BY diagnosis_group, age, admission_type_id, IF(number_inpatient > 2, 2, number_inpatient)),
pooled AS (
    SELECT diagnosis_group, sum(n)::BIGINT AS stays, sum(a + b)::BIGINT AS tested_stays,
           sum(a * d / n) AS r, nullif(sum(b * c / n), 0) AS s,
           sum((a + d) * a * d / n ^ 2) / (2 * nullif(r, 0) ^ 2) + sum((b + c) * b * c / n ^ 2) / (2 * s ^ 2)
           + sum(((a + d) * b * c + (b + c) * a * d) / n ^ 2) / (2 * nullif(r, 0) * s) AS variance
    FROM cells GROUP BY diagnosis_group)
SELECT diagnosis_group, stays, tested_stays, r / s AS odds_ratio,
       r / s * exp(-1.96 * sqrt(variance)) AS odds_ratio_low, r / s * exp(1.96 * sqrt(variance)) AS odds_ratio_high
FROM pooled"""

READMISSION_CURVES = f"""
WITH {STAYS_CTES},
timed AS (SELECT * FROM stays WHERE patient_nbr IS NOT NULL AND admitted_at <= discharged_at),
record AS (
    SELECT admitted_at::DATE AS last_day FROM timed
    QUALIFY row_number() OVER (ORDER BY admitted_at DESC) = ceil(count(*) OVER () / 1000) + 1),
episodes AS (
    SELECT *, lead(started_at::DATE) OVER (PARTITION BY patient_nbr ORDER BY started_at) - ended_at::DATE AS gap_days
    FROM ({CARE_EPISODES})),
followed AS (
    SELECT diagnosis_group, gap_days, unnest(range(least(gap_days, last_day - ended_at::DATE) + 1))::INT AS day
    FROM record, episodes e JOIN ({STAY_FEATURES}) f ON f.encounter_id = first_encounter_id
    WHERE NOT EXISTS (
        SELECT 1 FROM timed s WHERE s.patient_nbr = e.patient_nbr AND s.admitted_at BETWEEN started_at AND ended_at
                                AND s.discharge_disposition_id IN (11, 12))),
days AS (
    SELECT diagnosis_group, day, count(*) AS at_risk, count(*) FILTER (gap_days = day) AS readmissions
    FROM followed GROUP BY diagnosis_group, day)
SELECT *, 1 - product(1 - readmissions / at_risk) OVER (PARTITION BY diagnosis_group ORDER BY day) AS readmitted_share
FROM days WHERE readmissions > 0"""
