"""DuckDB reference queries used by the tests to verify the model monitoring reports."""

from wardlake.plans.exploration_sql import unpivot_sql
from wardlake.plans.stays_sql import STAYS_CTES

_ORDER_BY_LATEST = "ORDER BY scored_at DESC, prediction_id DESC"

_LABELLED_PREDICTION_CTES = f"""{STAYS_CTES},
judged AS (
    SELECT * FROM prediction_log JOIN stays USING (encounter_id) WHERE score BETWEEN 0 AND 1 AND label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_version, encounter_id {_ORDER_BY_LATEST}) = 1)"""

# ROC AUC from the rank sum of the positive class (Mann-Whitney U), using the mean rank for ties.
_AUC = """(sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
          / nullif(sum(label) * sum(1 - label), 0) AS auc"""


def _mean_rank_sql(partition_by: str) -> str:
    window = f"OVER (PARTITION BY {partition_by} ORDER BY score)"
    return f"(rank() {window} + count(*) {window}) / 2 AS mean_rank"


VERSION_QUALITY = f"""
WITH {_LABELLED_PREDICTION_CTES},
ranked AS (
    SELECT *, {_mean_rank_sql("model_version")},
           avg(label) OVER (PARTITION BY model_version ORDER BY score DESC) AS hit_share
    FROM judged)
SELECT model_version, count(*) AS stays, sum(label)::BIGINT AS readmissions, {_AUC},
       avg(hit_share) FILTER (label = 1) AS average_precision, avg((score - label) ^ 2) AS brier,
       avg(-ln(greatest(IF(label = 1, score, 1 - score), 1e-15))) AS log_loss
FROM ranked GROUP BY model_version"""

GROUP_QUALITY = f"""
WITH {_LABELLED_PREDICTION_CTES},
cells AS ({unpivot_sql("judged", "model_version, score, label", ["race", "gender", "age", "hospital_id"])}),
ranked AS (SELECT *, {_mean_rank_sql("model_version, column_name, v")} FROM cells)
SELECT model_version, column_name, v AS category, count(*) AS stays, avg(score) AS mean_score,
       avg(label) AS observed_rate, {_AUC}
FROM ranked GROUP BY model_version, column_name, v"""

MONTHLY_QUALITY = f"""
WITH {_LABELLED_PREDICTION_CTES},
dated AS (SELECT *, date_trunc('month', discharged_at)::DATE AS discharge_month FROM judged),
placed AS (
    SELECT *, (SELECT avg((sign(s.score - o.score) * (s.label - o.label) + 1) / 2) FROM dated o
               WHERE o.model_version = s.model_version AND o.discharge_month IS NOT DISTINCT FROM s.discharge_month
                 AND o.label <> s.label) AS well_ordered
    FROM dated s)
SELECT model_version, discharge_month, count(*) AS stays, avg(score) AS mean_score, avg(label) AS observed_rate,
       avg(well_ordered) AS auc,
       sqrt(var_samp(well_ordered) FILTER (label = 1) / sum(label)
            + var_samp(well_ordered) FILTER (label = 0) / sum(1 - label)) AS auc_stderr
FROM placed GROUP BY model_version, discharge_month"""

THRESHOLD_METRICS = f"""
WITH {_LABELLED_PREDICTION_CTES},
flags AS (SELECT model_version, pct, label, score >= pct::DOUBLE / 100 AS flagged FROM judged, range(101) r(pct))
SELECT model_version, pct::INT AS threshold_pct,
       count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 1) AS fn, count(*) FILTER (NOT flagged AND label = 0) AS tn,
       tp / nullif(tp + fp, 0) AS ppv, tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM flags GROUP BY model_version, pct"""

CALIBRATION = f"""
WITH {_LABELLED_PREDICTION_CTES},
tenths AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY model_version ORDER BY score DESC, encounter_id) - 1)
              // count(*) OVER (PARTITION BY model_version) + 1 AS tenth
    FROM judged)
SELECT model_version, tenth::INT AS decile, count(*) AS stays, avg(score) AS mean_score,
       avg(label) AS observed_rate,
       sum(sum(label)) OVER (PARTITION BY model_version ORDER BY tenth)
           / nullif(sum(sum(label)) OVER (PARTITION BY model_version), 0) AS captured_share
FROM tenths GROUP BY model_version, tenth"""

WORKLIST = f"""
WITH {STAYS_CTES},
scored AS (
    SELECT *, date_trunc('month', discharged_at)::DATE AS discharge_month
    FROM prediction_log JOIN latest USING (encounter_id)
    WHERE score BETWEEN 0 AND 1 AND hospital_id IS NOT NULL AND patient_nbr IS NOT NULL
      AND discharged_at IS NOT NULL AND coalesce(discharge_disposition_id, 0) NOT IN (11, 12)
    QUALIFY row_number() OVER (PARTITION BY encounter_id {_ORDER_BY_LATEST}) = 1),
people AS (
    SELECT DISTINCT ON (hospital_id, discharge_month, patient_nbr) * FROM scored ORDER BY score DESC, encounter_id)
SELECT hospital_id, discharge_month,
       row_number() OVER (PARTITION BY hospital_id, discharge_month ORDER BY score DESC, encounter_id)::INT
           AS list_rank,
       patient_nbr, encounter_id, score
FROM people QUALIFY list_rank <= 10"""
