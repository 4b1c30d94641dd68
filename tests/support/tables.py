"""Helpers for writing, reading and comparing small test tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def write_tables(tables_dir, **tables):
    """Write all input tables from lists of tuples or dicts. Omitted tables are empty and omitted values are null."""
    Path(tables_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


def read_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def run_sql(tables_dir, sql):
    """Run a DuckDB query over the tables and return its ``(column, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, comparing floats to nine digits."""
    actual = _sort_rows(map(tuple, df.collect()))
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, tables_dir, sql):
    expected_dtypes, expected_rows = run_sql(tables_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_rows(df, expected_rows)


def read_store_files(store):
    """Return the contents of every file in a local store, including temporary files, keyed by relative path."""
    root = Path(store.root)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: repr(
            [round(v, 6) + 0.0 if isinstance(v, float) else v for v in row]
        ),
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
