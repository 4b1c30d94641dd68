"""Parse mapping files (CSVs with one section per code list) and use them to decode stays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lower, min_by, struct, when

from wardlake.functions import csv
from wardlake.operators.running import running_max, with_running_aggregates
from wardlake.operators.stays import current_stays
from wardlake.schemas import CODE_COLUMNS
from wardlake.workspace import materialize


def parse_code_lists(lines: DataFrame, file_key: Sequence[str] = ()) -> DataFrame:
    """``id_column, code, description`` from the ``line_no, line_text`` of files told apart by ``file_key``.

    A line ``<column>,description`` opens a section, and a line ``<digits>,<text>`` in it defines a code. Of
    repeated codes the first counts. An empty or ``NULL`` text gives a null description.
    """
    pairs = lines.withColumn("fields", expr(csv.fields("line_text")))
    pairs = pairs.filter(f"array_size(fields) = 2 AND {csv.quotes_closed('line_text')}")
    pairs = materialize(
        pairs.selectExpr(
            *file_key, "line_no", "trim(fields[0]) AS term", "trim(fields[1]) AS text"
        )
    )

    is_header = lower("text") == "description"
    header = when(is_header, struct("line_no", lower("term").alias("id_column")))
    with_headers = with_running_aggregates(
        pairs, file_key, ["line_no"], heading=running_max(header)
    )
    definitions = with_headers.filter(
        ~is_header & isnotnull("heading") & col("term").rlike(r"^[0-9]{1,9}\z")
    )
    description = when(~col("text").isin("", "NULL"), col("text"))
    return definitions.groupBy(
        *file_key, "heading.id_column", col("term").cast("int").alias("code")
    ).agg(min_by(description, "line_no").alias("description"))


def compare_code_lists(landed_codes: DataFrame, network_codes: DataFrame) -> DataFrame:
    """Compare landed code descriptions with the network's; ``status`` is ``same``, ``reworded`` or ``unknown``."""
    variants = landed_codes.groupBy("id_column", "code", "description").agg(
        expr("count(*) AS files"), expr("count(DISTINCT container) AS containers")
    )
    reference = network_codes.selectExpr(
        "id_column", "code", "description AS network_description", "true AS defined"
    )
    status = """CASE WHEN defined IS NULL THEN 'unknown'
                     WHEN description <=> network_description THEN 'same'
                     ELSE 'reworded' END"""
    return (
        variants.join(reference, ["id_column", "code"], "left")
        .withColumn("status", expr(status))
        .drop("defined")
    )


def decode_stays(encounters: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Look up descriptions for each current stay's three codes, counting unmatched ones in ``unknown_codes``."""
    stays = current_stays(encounters, *CODE_COLUMNS)
    code_lists = materialize(code_lists)
    for column in CODE_COLUMNS:
        codes = code_lists.filter(col("id_column") == column)
        lookup = codes.selectExpr(
            f"code AS {column}", f"struct(description) AS {column}_entry"
        )
        stays = stays.join(lookup, column, "left")
    unknown_count = " + ".join(
        f"int({column} IS NOT NULL AND {column}_entry IS NULL)"
        for column in CODE_COLUMNS
    )
    return stays.selectExpr(
        "encounter_id",
        *[
            f"{column}_entry.description AS {column.removesuffix('_id')}"
            for column in CODE_COLUMNS
        ],
        f"{unknown_count} AS unknown_codes",
    )
