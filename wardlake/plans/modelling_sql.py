"""DuckDB reference query used by the tests to verify feature encoding."""

from wardlake.plans.stays_sql import STAYS_CTES
from wardlake.schemas import COUNT_COLUMNS

_Z_SCORES = [
    f"""coalesce(({name} - (SELECT avg({name}) FROM training))
                 / nullif((SELECT stddev_samp({name}) FROM training), 0), 0) AS {name}_z"""
    for name in COUNT_COLUMNS
]
_CATEGORY_INDICES = [
    f"""coalesce((SELECT place FROM (
            SELECT {name} AS v, row_number() OVER (ORDER BY count(*) DESC, {name}) AS place
            FROM training WHERE {name} IS NOT NULL GROUP BY {name} HAVING count(*) >= 10)
        WHERE v = stays.{name}), 0)::INT AS {name}_index"""
    for name in (
        "race",
        "gender",
        "age",
        "payer_code",
        "medical_specialty",
        "diag_1",
        "a1c_result",
        "insulin",
    )
]

ENCODED_INPUTS = f"""
WITH {STAYS_CTES},
training AS (SELECT * FROM stays WHERE admitted_at < '2024-01-01')
SELECT encounter_id, {", ".join(_Z_SCORES + _CATEGORY_INDICES)} FROM stays"""
