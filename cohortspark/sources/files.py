r"""CSV exchange with shared storage.

CSV is written in the RFC 4180 style (fields with commas, quotes or line breaks are
quoted; quotes are doubled), with a header line and UTF-8 text. Nulls are written as
``\N`` and empty strings as ``""``, so both survive a round trip. A text that is itself
``\N`` gets one more backslash on export and loses it on import. Leading and trailing
blanks are kept. Reading always takes a declared schema, so 64-bit ids, dates and text
keep their types and nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _replace_texts(df: DataFrame, pattern: str, new: str, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a regular expression to every text column except those of ``keep``."""
    texts = [f.name for f in df.schema if f.dataType.typeName() == "string" and f.name not in keep]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, new) for c in texts})


def export_csv(df: DataFrame, folder: str, mode: str = "errorifexists",
               partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a folder of CSV part files with a header line, optionally in one
    sub-folder per value of the ``partition_by`` columns. By default an existing folder
    is an error, so an export never removes earlier files."""
    escaped = _replace_texts(df, r"^(\\+N)\z", r"\\$1", partition_by)
    writer = escaped.write.mode(mode).options(**_CSV_OPTIONS).option("emptyValue", '""')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(folder)


def import_csv(spark: SparkSession, path: str, schema: str, pattern: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Read CSV files under ``path`` whose names match ``pattern`` (a glob such as
    ``drugs_*.csv``) as one table with the declared ``schema``."""
    reader = (spark.read.schema(schema).options(**_CSV_OPTIONS)
              .option("multiLine", "true").option("mode", "FAILFAST")
              .option("emptyValue", ""))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return _replace_texts(reader.csv(path), r"^\\(\\+N)\z", "$1")
