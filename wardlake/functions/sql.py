"""Spark SQL table function for listing archive entries."""

import io
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from wardlake.functions.zips import list_entry_names, open_zip


class _ZipEntriesUDTF:
    def eval(self, content: bytes | None) -> Iterator[tuple[int, str]]:
        if (archive := open_zip(io.BytesIO(content))) is not None:
            yield from enumerate(list_entry_names(archive))


def register_functions(spark: SparkSession) -> None:
    """Offer ``zip_entries``, as in ``SELECT url, entry_index, name FROM archives, LATERAL zip_entries(content)``."""
    spark.udtf.register(
        "zip_entries", udtf(_ZipEntriesUDTF, returnType="entry_index int, name string")
    )
