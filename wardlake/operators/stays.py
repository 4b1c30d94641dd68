"""Deduplication, validation and cleaning of hospital stays.

``encounters`` has one row per delivered version of a stay. The version with the latest ``updated_at``
fully replaces all earlier versions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, count_if, expr
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from wardlake.functions.stays import (
    AGE_FROM,
    LABEL,
    is_well_formed_diagnosis,
    clean_count,
    clean_text,
    normalize_text,
)
from wardlake.operators.key_filter import build_bloom_filter
from wardlake.operators.latest import get_latest_per_key
from wardlake.schemas import (
    COUNT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    ENCOUNTER_TYPES,
    TEXT_COLUMNS,
)
from wardlake.workspace import materialize, scratch_scope

# Maps each data quality problem to the SQL predicate that detects it.
VALIDATION_RULES = {
    "missing_patient": "patient_nbr IS NULL",
    "missing_hospital": "hospital_id IS NULL",
    "bad_times": "(admitted_at <= discharged_at) IS NOT TRUE",
    "bad_count": " OR ".join(f"{clean_count(name)} IS NULL" for name in COUNT_COLUMNS),
    "bad_age": f"{AGE_FROM} IS NULL",
    "bad_diagnosis": " OR ".join(
        [
            f"{clean_text('diag_1')} IS NULL",
            *[f"NOT {is_well_formed_diagnosis(name)}" for name in DIAGNOSIS_COLUMNS],
        ]
    ),
    "bad_label": f"{clean_text('readmitted')} IS NOT NULL AND {LABEL} IS NULL",
}

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def might_have_multiple_versions(encounters: DataFrame) -> Column:
    """Return a predicate that matches all rows of stays with multiple versions, with few false positives.

    The Bloom filter is built eagerly from the IDs alone and is valid as long as ``encounters`` returns the same rows.
    """
    with scratch_scope(encounters.sparkSession):
        duplicate_ids = (
            encounters.groupBy("encounter_id")
            .count()
            .filter("count > 1")
            .select("encounter_id")
        )
        return build_bloom_filter(materialize(duplicate_ids), ["encounter_id"])


def current_stays(
    encounters: DataFrame, *columns: str, revised: Column | None = None, **derived: str
) -> DataFrame:
    """Return each stay's latest version, with ``encounter_id``, the given ``columns`` and ``derived`` SQL expressions.

    The expressions are evaluated before the shuffle, so only their results are shuffled. If ``revised`` is given
    (from ``might_have_multiple_versions``), stays that don't match it skip the shuffle, at the cost of scanning
    the table twice. This pays off when many columns are selected.
    """
    selected_columns = list(dict.fromkeys(["encounter_id", *columns]))
    versions = encounters.selectExpr(
        *selected_columns,
        *[f"{expression} AS {name}" for name, expression in derived.items()],
        "updated_at AS _issued",
    )
    if revised is not None:
        single_version_stays = versions.filter(~revised).drop("_issued")
        return single_version_stays.unionByName(
            current_stays(encounters.filter(revised), *columns, **derived)
        )
    value_fields = versions.schema.fields[1:-1]
    if value_fields and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        # Fixed-width columns allow hash aggregation, which avoids sorting on both sides of the shuffle.
        latest = [
            expr(f"max_by({field.name}, _issued) AS {field.name}")
            for field in value_fields
        ]
        return versions.groupBy("encounter_id").agg(*latest)
    return get_latest_per_key(versions, ["encounter_id"], ["_issued"]).drop("_issued")


def labelled_stays(
    encounters: DataFrame, *columns: str, revised: Column | None = None, **derived: str
) -> DataFrame:
    """Return the ``current_stays`` that have a known outcome, with their ``label``."""
    return current_stays(
        encounters, *columns, revised=revised, **derived, label=LABEL
    ).filter("label IS NOT NULL")


def count_categories(
    stays: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return value counts (``column_name, category, stays``) for the raw ``columns``, grouped by ``per``.

    A category is normalized text, a code as a decimal string, or null. Raw values are counted first, so
    normalization runs once per distinct value rather than once per stay.
    """
    as_strings = stays.selectExpr(
        *per, *[f"string({name}) AS {name}" for name in columns]
    )
    raw_counts = (
        as_strings.unpivot(list(per), None, "column_name", "raw")
        .groupBy(*per, "column_name", "raw")
        .count()
    )
    category = expr(f"{normalize_text('raw')} AS category")
    return raw_counts.groupBy(*per, "column_name", category).agg(
        expr("sum(count) AS stays")
    )


def validate_stays(encounters: DataFrame) -> DataFrame:
    """Return each current stay with its raw values, a ``problems`` array and a ``valid`` flag."""
    checks = ", ".join(
        f"IF({condition}, '{problem}', '')"
        for problem, condition in VALIDATION_RULES.items()
    )
    return (
        current_stays(
            encounters,
            *ENCOUNTER_TYPES,
            revised=might_have_multiple_versions(encounters),
        )
        .withColumn("problems", expr(f"array_remove(array({checks}), '')"))
        .withColumn("valid", expr("array_size(problems) = 0"))
    )


def count_problems(validated: DataFrame) -> DataFrame:
    """Count the ``stays`` with each ``problem``, including zero counts."""
    counts = [
        count_if(array_contains("problems", problem)).alias(problem)
        for problem in VALIDATION_RULES
    ]
    return validated.agg(*counts).unpivot(
        [], list(VALIDATION_RULES), "problem", "stays"
    )


def clean_stays(stays: DataFrame) -> DataFrame:
    """Normalize text, convert missing-value placeholders to null, and add ``age_from`` and ``label``. Idempotent."""
    rules = {
        **{name: normalize_text(name) for name in TEXT_COLUMNS},
        **{name: f"upper({clean_text(name)})" for name in DIAGNOSIS_COLUMNS},
        **{name: clean_count(name) for name in COUNT_COLUMNS},
        "discharged_at": "IF(discharged_at < admitted_at, NULL, discharged_at)",
    }
    cleaned = [f"{rules.get(name, name)} AS {name}" for name in ENCOUNTER_TYPES]
    return stays.selectExpr(*cleaned, f"{AGE_FROM} AS age_from", f"{LABEL} AS label")
