"""RFC 4180 CSV exports for dashboards and other consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsentry.sources.outputs import VersionedOutput

# Spark's defaults would escape quotes with a backslash, trim whitespace and truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# CSV files with multiline fields are not splittable, so limit the size of each file.
MAX_RECORDS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, export_dir: str, name: str) -> str:
    """Overwrite the named export with ``df`` and return the path of the new version."""
    writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE)
    return VersionedOutput(df.sparkSession, export_dir, name).replace(writer.csv)


def read_export(
    spark: SparkSession, export_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read an export. Empty strings become null; a mismatched header or malformed record fails the read."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **strict_options)
        .csv(VersionedOutput(spark, export_dir, name).path())
    )
