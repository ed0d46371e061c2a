"""Header CSV files that give back exactly the values that were written.

Values with commas, quotes or line breaks are quoted, inner quotes doubled. NULL
is an empty field and an empty text a pair of quotes, so both stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FORMAT = {"header": "true", "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Timestamps are written with microseconds; any number of digits is read.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: Stands for NULL while a line is read. It is no character, so no text holds it.
_NULL = "\ufffe"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of header CSV files, replacing an earlier one."""
    df.write.mode("overwrite").options(**_FORMAT, timestampNTZFormat=TIMESTAMP_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with declared types.

    A value that does not fit its type, and a header with other names, stop the
    job instead of turning into NULLs. Values may span lines, so a file is read by
    one task; large tables should come as many files.
    """
    return spark.read.schema(schema).options(**_FORMAT, multiLine=True, nullValue=_NULL, enforceSchema=False, mode="FAILFAST").csv(path)
