"""Predefined jobs that run on a directory of input tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``. Jobs that write tables or models also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

# Default cutoff date: earlier data is history used for initial state or training; the rest is treated as new.
CUTOFF = date(2024, 1, 1)
