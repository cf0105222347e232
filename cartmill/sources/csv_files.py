"""Lossless CSV import and export for tables.

Files follow RFC 4180 and are UTF-8 encoded with a header row. Null is written as an empty field and
an empty string as ``""``, so no string is reserved as a null marker. PostgreSQL's
``COPY ... CSV HEADER`` reads and writes the same format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.schema import TEXT, Table

CORRUPT_RECORD_COLUMN = "unparsed_record"

# Cap the file size because a multiline CSV file is not splittable and is read by a single task.
RECORDS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, out_dir: str) -> None:
    """Write the DataFrame as CSV to a directory that must not already exist."""
    string_df = df.select(*(F.col(name).cast(TEXT) for name in df.columns))
    string_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(out_dir)


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read CSV with the table's schema, keeping malformed records as text in ``unparsed_record``.

    The read fails if a file's header does not match the table's column names and order.
    """
    return (
        spark.read.schema(table.schema.add(CORRUPT_RECORD_COLUMN, TEXT))
        .options(
            **_CSV_OPTIONS,
            multiLine=any(field.type == TEXT for field in table.fields),
            enforceSchema=False,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            # Spark reads "" as null by default, so use a random null marker that matches no value.
            nullValue=uuid.uuid4().hex,
        )
        .csv(path)
    )
