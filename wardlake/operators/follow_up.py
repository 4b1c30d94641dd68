"""Post-discharge follow-up: readmissions, transfers and label delays.

These operators use running aggregates over each patient's ordered stays instead of a self-join,
so they scale even under heavy skew, such as millions of stays sharing one patient number.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    desc,
    desc_nulls_last,
    expr,
    product,
    to_date,
)

from wardlake.functions.stays import DIED, LABEL, diagnosis_group
from wardlake.operators.running import (
    running_max,
    running_max_exclusive,
    running_min,
    with_running_aggregates,
)
from wardlake.operators.stays import current_stays
from wardlake.workspace import materialize

READMISSION_DAYS = 30

# The latest 1/N of admissions are treated as outliers because their dates may be wrong.
ADMISSIONS_PER_OUTLIER = 1000


def get_stays_with_valid_times(
    encounters: DataFrame, *columns: str, **derived: str
) -> DataFrame:
    """Return materialized ``current_stays`` that have a patient number and ``admitted_at <= discharged_at``."""
    stays = current_stays(
        encounters, "patient_nbr", "admitted_at", "discharged_at", *columns, **derived
    )
    return materialize(
        stays.filter("patient_nbr IS NOT NULL AND admitted_at <= discharged_at")
    )


def with_next_admission(stays: DataFrame) -> DataFrame:
    """Add ``next_encounter_id`` and ``gap_days`` (calendar days until that admission) to stays with valid times.

    The next stay is the patient's first other stay admitted at or after the discharge; ties go to the lowest ID.
    """
    # Events are sorted newest first, so each discharge's frame covers the admissions at or after it. A zero-length
    # stay may match itself, so it gets an extra event just after its own admission to find the next candidate.
    events = stays.selectExpr(
        "*",
        """stack(3, discharged_at, NULL, false,
                    admitted_at, encounter_id, true,
                    IF(admitted_at = discharged_at, admitted_at, NULL), encounter_id, false)
           AS (moment, tiebreak, is_admission)""",
    ).filter("moment IS NOT NULL")
    admission = expr("IF(is_admission, struct(moment, encounter_id), NULL)")
    newest_first = [desc("moment"), desc_nulls_last("tiebreak"), "is_admission"]
    return (
        with_running_aggregates(
            events, ["patient_nbr"], newest_first, seen=running_min(admission)
        )
        .filter("NOT is_admission")
        .groupBy(*stays.columns)
        .agg(expr("min(seen) FILTER (WHERE seen.encounter_id != encounter_id) AS next"))
        .selectExpr(
            *stays.columns,
            "next.encounter_id AS next_encounter_id",
            "datediff(date(next.moment), date(discharged_at)) AS gap_days",
        )
    )


def audit_labels(encounters: DataFrame) -> DataFrame:
    """For stays with valid times, check whether the reported label ``agrees`` with ``observed`` 30-day readmission."""
    observed = f"IF(gap_days <= {READMISSION_DAYS}, 1, 0)"
    return with_next_admission(
        get_stays_with_valid_times(encounters, label=LABEL)
    ).selectExpr(
        "encounter_id",
        "next_encounter_id",
        "gap_days",
        f"{observed} AS observed",
        "label",
        f"label = {observed} AS agrees",
    )


def get_observation_end(stays: DataFrame) -> DataFrame:
    """Return one row with the ``last_day`` of admissions, excluding the latest 0.1% (at least one) as outliers."""
    daily_counts = (
        stays.filter("admitted_at IS NOT NULL")
        .groupBy(to_date("admitted_at").alias("day"))
        .count()
    )
    cumulative = daily_counts.selectExpr(
        "day",
        "sum(count) OVER (ORDER BY day DESC) AS since",
        "sum(count) OVER () AS total",
    )
    return cumulative.filter(
        f"since > ceil(total / {ADMISSIONS_PER_OUTLIER})"
    ).selectExpr("max(day) AS last_day")


def estimate_time_to_readmission(encounters: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of ``readmitted_share`` by diagnosis group and ``day`` after discharge.

    The unit is the episode of care, grouped by its first stay's diagnosis, so transfers aren't readmissions. Patients
    discharged alive are followed until readmission or the end of observation, so recent episodes are right-censored
    rather than counted as never readmitted. Returns a row for each day with at least one readmission.
    """
    stays = get_stays_with_valid_times(
        encounters, diagnosis_group=diagnosis_group("diag_1"), died=DIED
    )
    episodes = _group_by_episode(stays).agg(
        expr("min(admitted_at) AS admitted_at"),
        expr("max(discharged_at) AS discharged_at"),
        expr(
            "min_by(diagnosis_group, struct(admitted_at, encounter_id)) AS diagnosis_group"
        ),
        expr("bool_or(died) AS died"),
    )
    exit_counts = (
        with_next_admission(
            materialize(
                episodes.withColumnRenamed("first_encounter_id", "encounter_id")
            )
        )
        .filter("NOT died")
        .withColumn(
            "days_seen",
            datediff(get_observation_end(stays).scalar(), to_date("discharged_at")),
        )
        .filter("days_seen >= 0")
        .groupBy("diagnosis_group", expr("least(gap_days, days_seen) AS day"))
        .agg(
            expr("count(*) AS leaving"),
            expr("count_if(gap_days <= days_seen) AS readmissions"),
        )
    )
    # Each group now has at most one row per day, so the window partitions are small.
    day_window = Window.partitionBy("diagnosis_group").orderBy("day")
    return (
        exit_counts.withColumn(
            "at_risk",
            F.sum("leaving").over(day_window.rowsBetween(0, Window.unboundedFollowing)),
        )
        .withColumn(
            "readmitted_share",
            1 - product(expr("1 - readmissions / at_risk")).over(day_window),
        )
        .filter("readmissions > 0")
        .select("diagnosis_group", "day", "at_risk", "readmissions", "readmitted_share")
    )


def build_care_episodes(encounters: DataFrame) -> DataFrame:
    """Merge contiguous stays into one row per episode of care, so a transfer isn't mistaken for a readmission.

    A stay with valid times continues the episode if it starts on or before the patient's latest prior discharge date.
    """
    return _group_by_episode(get_stays_with_valid_times(encounters, "hospital_id")).agg(
        expr("min(admitted_at) AS started_at"),
        expr("max(discharged_at) AS ended_at"),
        expr("count(*) AS stays"),
        expr("count(DISTINCT hospital_id) AS hospitals"),
    )


def _group_by_episode(stays: DataFrame) -> GroupedData:
    partition_by = ["patient_nbr"]
    order_by = ["admitted_at", "encounter_id"]
    stays = with_running_aggregates(
        stays,
        partition_by,
        order_by,
        in_care_until=running_max_exclusive("discharged_at"),
    )
    episode_start = expr(
        "IF(date(admitted_at) <= date(in_care_until), NULL, struct(admitted_at, encounter_id))"
    )
    stays = with_running_aggregates(
        stays, partition_by, order_by, opening=running_max(episode_start)
    )
    return stays.groupBy(
        "patient_nbr", expr("opening.encounter_id AS first_encounter_id")
    )


def summarize_label_delays(encounters: DataFrame) -> DataFrame:
    """Summarize days from discharge to first label per hospital, with counts of pending and reversed labels.

    This shows how old stays must be before they can be used for training or evaluation.
    """
    stays = (
        encounters.withColumn("label", expr(LABEL))
        .groupBy("encounter_id")
        .agg(
            expr("max_by(hospital_id, updated_at) AS hospital_id"),
            expr("max_by(date(discharged_at), updated_at) AS discharged_on"),
            expr("max_by(label, updated_at) IS NULL AS pending"),
            expr(
                "min(date(updated_at)) FILTER (WHERE label IS NOT NULL) AS labelled_on"
            ),
            expr("min(label) != max(label) AS reversed"),
        )
    )
    # Spark buffers a count per distinct delay rather than every stay, so memory doesn't grow with hospital size.
    order_by_delay = "WITHIN GROUP (ORDER BY datediff(labelled_on, discharged_on))"
    return stays.groupBy("hospital_id").agg(
        expr("count(*) AS stays"),
        expr("count_if(pending) AS pending"),
        expr("count_if(reversed) AS reversed"),
        expr(f"int(percentile_disc(0.5) {order_by_delay}) AS median_days"),
        expr(f"int(percentile_disc(0.9) {order_by_delay}) AS p90_days"),
    )
