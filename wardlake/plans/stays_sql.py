"""DuckDB reference queries that compute the expected results of the stay jobs for tests."""

from wardlake.schemas import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    DRUG_COLUMNS,
    TEXT_COLUMNS,
)

_CLEANED_COLUMNS = [
    *[
        f"{'upper' if name in DIAGNOSIS_COLUMNS else 'lower'}(nullif(nullif(trim({name}, ' '), ''), '?')) AS {name}"
        for name in TEXT_COLUMNS
    ],
    *[
        f"CASE WHEN {name} >= 0 AND {name} < 999 THEN {name} END AS {name}"
        for name in COUNT_COLUMNS
    ],
]

# ``latest`` holds the latest raw version of each stay, and ``stays`` cleans its text and count columns.
STAYS_CTES = f"""
latest AS (
    SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) = 1),
bands AS (SELECT '[' || low || '-' || (low + 10) || ')' AS age, low::INT AS age_from FROM range(0, 100, 10) r(low)),
stays AS (
    SELECT t.*, age_from, CASE WHEN readmitted = '<30' THEN 1 WHEN readmitted IN ('>30', 'no') THEN 0 END AS label
    FROM (SELECT * REPLACE ({", ".join(_CLEANED_COLUMNS)}) FROM latest) t LEFT JOIN bands USING (age))"""

CLEAN_STAYS = f"""
WITH {STAYS_CTES}
SELECT * REPLACE (IF(discharged_at < admitted_at, NULL, discharged_at) AS discharged_at) FROM stays"""

STAY_PROBLEMS = rf"""
WITH {STAYS_CTES},
checked AS (
    SELECT encounter_id, [problem FOR problem IN [
        IF(patient_nbr IS NULL, 'missing_patient', NULL),
        IF(hospital_id IS NULL, 'missing_hospital', NULL),
        IF(discharged_at >= admitted_at, NULL, 'bad_times'),
        IF({" + ".join(COUNT_COLUMNS)} IS NULL, 'bad_count', NULL),
        IF(age_from IS NULL, 'bad_age', NULL),
        IF(diag_1 IS NULL OR len([code FOR code IN [diag_1, diag_2, diag_3]
               IF NOT regexp_full_match(code, '(\d\d\d|V\d\d|E\d\d\d)(\.\d\d?)?')]) > 0, 'bad_diagnosis', NULL),
        IF(readmitted NOT IN ('<30', '>30', 'no'), 'bad_label', NULL)] IF problem IS NOT NULL] AS problems
    FROM stays)
SELECT *, len(problems) = 0 AS valid FROM checked"""

MERGED_STAYS = f"""
WITH {STAYS_CTES},
history AS (
    SELECT encounter_id, min(updated_at) AS first_at, count(DISTINCT updated_at) AS versions
    FROM encounters GROUP BY encounter_id)
SELECT encounter_id,
       CASE WHEN updated_at < '2024-01-01' THEN 'kept' WHEN first_at < '2024-01-01' THEN 'updated'
            ELSE 'inserted' END AS action,
       versions, updated_at, patient_nbr, hospital_id, diag_1, readmitted
FROM latest JOIN history USING (encounter_id)"""

DECODED_STAYS = f"""
WITH {STAYS_CTES},
split AS (
    SELECT line_no, [
        trim(IF(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), ' ')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM mapping_lines WHERE len(string_split(line_text, '"')) % 2 = 1),
pairs AS (SELECT line_no, fields[1] AS term, fields[2] AS words FROM split WHERE len(fields) = 2),
headings AS (SELECT line_no, lower(term) AS id_column FROM pairs WHERE lower(words) = 'description'),
codes AS (
    SELECT id_column, try_cast(term AS INT) AS code,
           nullif(nullif(first(words ORDER BY p.line_no), ''), 'NULL') AS description
    FROM pairs p ASOF JOIN headings h ON p.line_no >= h.line_no
    WHERE p.line_no > h.line_no AND regexp_full_match(term, '[0-9]{{1,9}}') GROUP BY id_column, code)
SELECT encounter_id, a.description AS admission_type, d.description AS discharge_disposition,
       s.description AS admission_source,
       (list_count([{", ".join(CODE_COLUMNS)}]) - list_count([a.code, d.code, s.code]))::INT AS unknown_codes
FROM latest
LEFT JOIN codes a ON a.id_column = 'admission_type_id' AND a.code = admission_type_id
LEFT JOIN codes d ON d.id_column = 'discharge_disposition_id' AND d.code = discharge_disposition_id
LEFT JOIN codes s ON s.id_column = 'admission_source_id' AND s.code = admission_source_id"""

LABEL_AUDIT = f"""
WITH {STAYS_CTES},
timed AS (SELECT * FROM stays WHERE patient_nbr IS NOT NULL AND admitted_at <= discharged_at)
SELECT s.encounter_id, n.encounter_id AS next_encounter_id,
       (n.admitted_at::DATE - s.discharged_at::DATE)::INT AS gap_days, IF(gap_days <= 30, 1, 0) AS observed,
       s.label, s.label = observed AS agrees
FROM timed s LEFT JOIN timed n
    ON n.patient_nbr = s.patient_nbr AND n.encounter_id <> s.encounter_id AND n.admitted_at >= s.discharged_at
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY n.admitted_at, n.encounter_id) = 1"""

STAY_FEATURES = rf"""
WITH {STAYS_CTES},
coded AS (
    SELECT *, try_cast(regexp_extract(diag_1, '^(\d\d\d)(\.|$)', 1) AS INT) AS code,
           [{", ".join(DRUG_COLUMNS)}] AS drugs
    FROM stays)
SELECT encounter_id, age_from + 5 AS age_mid,
       number_outpatient + number_emergency + number_inpatient AS prior_visits,
       len([dose FOR dose IN drugs IF dose IN ('steady', 'up', 'down')])::INT AS drugs_taken,
       len([dose FOR dose IN drugs IF dose IN ('up', 'down')])::INT AS dose_changes,
       a1c_result IS NOT NULL AND a1c_result <> 'none' AS a1c_tested,
       CASE WHEN code BETWEEN 140 AND 239 THEN 'neoplasm' WHEN code = 250 THEN 'diabetes'
            WHEN code BETWEEN 390 AND 459 THEN 'circulatory' WHEN code BETWEEN 460 AND 519 THEN 'respiratory'
            WHEN code BETWEEN 520 AND 579 THEN 'digestive' WHEN code BETWEEN 580 AND 629 THEN 'genitourinary'
            WHEN code BETWEEN 710 AND 739 THEN 'musculoskeletal' WHEN code >= 800 THEN 'injury'
            WHEN diag_1 IS NOT NULL THEN 'other' END AS diagnosis_group,
       label
FROM coded"""

HISTORY_FEATURES = f"""
WITH {STAYS_CTES},
pairs AS (
    SELECT s.encounter_id, e.hospital_id, e.time_in_hospital, s.admitted_at::DATE - e.discharged_at::DATE AS distance
    FROM stays s LEFT JOIN (SELECT * FROM stays WHERE admitted_at <= discharged_at) e
        ON e.patient_nbr = s.patient_nbr AND e.discharged_at < s.admitted_at
    WHERE s.patient_nbr IS NOT NULL AND s.admitted_at IS NOT NULL),
features AS (
    SELECT encounter_id, count(distance) AS earlier_stays, count(DISTINCT hospital_id) AS earlier_hospitals,
           min(distance)::INT AS days_since_discharge, count(*) FILTER (distance <= 365) AS stays_365d,
           coalesce(sum(time_in_hospital) FILTER (distance <= 365), 0)::BIGINT AS bed_days_365d
    FROM pairs GROUP BY encounter_id)
SELECT encounter_id, features.* EXCLUDE (encounter_id) FROM latest LEFT JOIN features USING (encounter_id)"""

LABEL_DELAYS = f"""
WITH {STAYS_CTES},
reported AS (
    SELECT encounter_id, min(updated_at) AS first_at, count(DISTINCT trim(readmitted, ' ') = '<30') AS answers
    FROM encounters WHERE lower(trim(readmitted, ' ')) IN ('<30', '>30', 'no') GROUP BY encounter_id),
hospitals AS (
    SELECT hospital_id, count(*) AS stays, count(*) - count(label) AS pending,
           count(*) FILTER (answers = 2) AS reversed,
           list_sort(list(first_at::DATE - discharged_at::DATE), 'ASC', 'NULLS LAST') AS days, list_count(days) AS n
    FROM stays LEFT JOIN reported USING (encounter_id) GROUP BY hospital_id)
SELECT * EXCLUDE (days, n), days[(n + 1) // 2]::INT AS median_days, days[(9 * n + 9) // 10]::INT AS p90_days
FROM hospitals"""

CARE_EPISODES = f"""
WITH {STAYS_CTES},
timed AS (SELECT * FROM stays WHERE patient_nbr IS NOT NULL AND admitted_at <= discharged_at),
openings AS (
    SELECT * FROM timed s WHERE NOT EXISTS (
        SELECT 1 FROM timed e
        WHERE e.patient_nbr = s.patient_nbr AND (e.admitted_at, e.encounter_id) < (s.admitted_at, s.encounter_id)
          AND e.discharged_at::DATE >= s.admitted_at::DATE))
SELECT s.patient_nbr, o.encounter_id AS first_encounter_id, min(s.admitted_at) AS started_at,
       max(s.discharged_at) AS ended_at, count(*) AS stays, count(DISTINCT s.hospital_id) AS hospitals
FROM timed s ASOF JOIN openings o ON s.patient_nbr = o.patient_nbr AND s.admitted_at >= o.admitted_at
GROUP BY s.patient_nbr, o.encounter_id"""
