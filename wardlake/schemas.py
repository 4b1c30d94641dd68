"""Input table schemas, and column groups shared across jobs."""

OBJECT_KEY = ("container", "object_key")
LISTING_KEY = ("container", "listed_at")

# Sort key for uploads to the same object key: higher values mean a later write.
UPLOAD_ORDER = ("source_id", "entry_index")

CODE_COLUMNS = ("admission_type_id", "discharge_disposition_id", "admission_source_id")
COUNT_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")
DRUG_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "glimepiride",
    "glipizide",
    "glyburide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "insulin",
)

# The data type of each ``encounters`` column, in schema order.
ENCOUNTER_TYPES = {
    **dict.fromkeys(("encounter_id", "patient_nbr", "hospital_id"), "bigint"),
    **dict.fromkeys(("admitted_at", "discharged_at", "updated_at"), "timestamp_ntz"),
    **dict.fromkeys(("race", "gender", "age", "weight"), "string"),
    **dict.fromkeys(CODE_COLUMNS, "int"),
    **dict.fromkeys(("payer_code", "medical_specialty"), "string"),
    **dict.fromkeys(COUNT_COLUMNS, "int"),
    **dict.fromkeys((*DIAGNOSIS_COLUMNS, "max_glu_serum", "a1c_result"), "string"),
    **dict.fromkeys(
        (*DRUG_COLUMNS, "med_change", "diabetes_med", "readmitted"), "string"
    ),
}
TEXT_COLUMNS = tuple(
    name for name, dtype in ENCOUNTER_TYPES.items() if dtype == "string"
)

TABLE_SCHEMAS = {
    "ingest_requests": "source_id bigint, url string, container string, requested_at timestamp_ntz",
    "origin_responses": "url string, status_code int, redirect_url string, body binary",
    "store_containers": "container string, created_at timestamp_ntz",
    "stored_objects": "container string, object_key string, content binary",
    "pending_uploads": (
        "source_id bigint, entry_index int, container string, object_key string, content binary, "
        "queued_at timestamp_ntz"
    ),
    "store_listings": (
        "container string, object_key string, listed_at timestamp_ntz, size_bytes bigint, "
        "modified_at timestamp_ntz"
    ),
    "encounters": ", ".join(
        f"{name} {dtype}" for name, dtype in ENCOUNTER_TYPES.items()
    ),
    "mapping_lines": "line_no bigint, line_text string",
    "prediction_log": (
        "prediction_id bigint, encounter_id bigint, model_version string, scored_at timestamp_ntz, "
        "score double"
    ),
}
