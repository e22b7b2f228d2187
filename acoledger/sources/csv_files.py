"""CSV read and write options that round-trip strings losslessly.

Files are UTF-8 with a header row and RFC 4180 quoting. An unquoted empty field is null and a
quoted empty field is the empty string. Schema inference is never used, because it would strip
leading zeros from IDs and codes.
"""

import uuid

from pyspark.sql import DataFrame

_DIALECT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads any field equal to nullValue as null, quoted or not. Use a random sentinel that
# never appears in the data so that only unquoted empty fields are read as null.
READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": "true",
    "nullValue": f"null-{uuid.uuid4().hex}",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV that round-trips with ``READ_OPTIONS``."""
    df.write.options(**_DIALECT_OPTIONS, lineSep="\n").csv(path)
