"""SQL expressions that clean and derive values from the raw columns of a hospital stay.

They are SQL strings rather than Column objects so that a saved model can embed the same rules the reports use.
"""

from collections.abc import Iterable
from datetime import date

from wardlake.schemas import DRUG_COLUMNS, TEXT_COLUMNS

# Counts outside [0, MAX_COUNT] are sentinels for "unknown".
MAX_COUNT = 998

AGE_BANDS = tuple(f"[{lower}-{lower + 10})" for lower in range(0, 100, 10))

# Drug column values indicating that the dose changed during the stay, or that the drug was given at all.
DOSE_CHANGED_STATES = ("up", "down")
DRUG_TAKEN_STATES = ("steady", *DOSE_CHANGED_STATES)

# The discharge dispositions that mean the patient died.
DEATH_DISPOSITIONS = (11, 12)

# Maps each diagnosis group to its inclusive range of three-digit ICD-9 codes.
DIAGNOSIS_GROUPS = {
    "neoplasm": (140, 239),
    "diabetes": (250, 250),
    "circulatory": (390, 459),
    "respiratory": (460, 519),
    "digestive": (520, 579),
    "genitourinary": (580, 629),
    "musculoskeletal": (710, 739),
    "injury": (800, 999),
}


def to_sql_literals(values: Iterable[str]) -> str:
    """Format string constants as a comma-separated list of SQL literals."""
    return ", ".join(f"'{value}'" for value in values)


def clean_text(column: str) -> str:
    """Trim a text column, returning null if the result is empty or a question mark."""
    return f"IF(trim({column}) IN ('', '?'), NULL, trim({column}))"


def normalize_text(column: str) -> str:
    """Clean and lowercase a text column."""
    return f"lower({clean_text(column)})"


def to_category(column: str) -> str:
    """Convert a column to a categorical value by normalizing text or casting numeric codes to string."""
    return normalize_text(column) if column in TEXT_COLUMNS else f"string({column})"


def is_before(column: str, cutoff_date: date) -> str:
    """Check whether a timestamp is before the start of ``cutoff_date``."""
    return f"{column} < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'"


def truncate_to_month(column: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({column}), 'month')"


def clean_count(column: str) -> str:
    """Return the count, or null if it is a sentinel for "unknown"."""
    return f"IF({column} BETWEEN 0 AND {MAX_COUNT}, {column}, NULL)"


def log_count(column: str) -> str:
    """Compute ln(1 + count) to compress the long tail. Unknown counts are imputed as 0."""
    return f"log1p(coalesce({clean_count(column)}, 0))"


def drug_flag(column: str, states: Iterable[str] = DRUG_TAKEN_STATES) -> str:
    """Return 1 if a drug column matches one of ``states``, otherwise 0."""
    return f"IF(lower(trim({column})) IN ({to_sql_literals(states)}), 1, 0)"


def diagnosis_stem(column: str) -> str:
    """Return the uppercase diagnosis code before the first dot, as a string to preserve leading zeros ('038')."""
    return f"substring_index(upper(trim({column})), '.', 1)"


def is_well_formed_diagnosis(column: str) -> str:
    """Check whether a diagnosis matches the ICD-9 code format; null if the diagnosis is missing."""
    return (
        normalize_text(column)
        + r" RLIKE r'^([0-9]{3}|v[0-9]{2}|e[0-9]{3})(\.[0-9]{1,2})?\z'"
    )


def diagnosis_group(column: str) -> str:
    """Map a diagnosis to its group, defaulting to 'other'; null if the diagnosis is missing."""
    stem = diagnosis_stem(column)
    when_clauses = " ".join(
        f"WHEN {stem} BETWEEN '{min_code}' AND '{max_code}' THEN '{group}'"
        for group, (min_code, max_code) in DIAGNOSIS_GROUPS.items()
    )
    return rf"""CASE WHEN {clean_text(column)} IS NULL THEN NULL
                     WHEN {stem} NOT RLIKE r'^[0-9]{{3}}\z' THEN 'other' {when_clauses} ELSE 'other' END"""


# 1 if the patient was readmitted within 30 days, 0 if later or never, null if the outcome is not yet known.
LABEL = "CASE lower(trim(readmitted)) WHEN '<30' THEN 1 WHEN '>30' THEN 0 WHEN 'no' THEN 0 END"

# Lower bound of the age band; null for values not in AGE_BANDS.
AGE_FROM = f"int(nullif(array_position(array({to_sql_literals(AGE_BANDS)}), trim(age)), 0) - 1) * 10"

DIED = f"(discharge_disposition_id IN {DEATH_DISPOSITIONS}) IS TRUE"
A1C_TESTED = f"coalesce({normalize_text('a1c_result')} != 'none', false)"
DRUGS_TAKEN = " + ".join(drug_flag(drug) for drug in DRUG_COLUMNS)
DOSE_CHANGES = " + ".join(drug_flag(drug, DOSE_CHANGED_STATES) for drug in DRUG_COLUMNS)
