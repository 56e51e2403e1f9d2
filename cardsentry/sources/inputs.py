"""Source datasets: one Parquet file or folder per input, read with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from cardsentry import schemas
from cardsentry.errors import SchemaError

# One SQL literal per data type, chosen so that it never occurs in the input data.
_MISSING_COLUMN_SENTINELS = {
    schemas.TEXT: "'<column absent from file>'",
    schemas.LONG: "-9223372036854775807L",
    schemas.DOUBLE: "-1.7E308D",
    schemas.TIME: "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
}


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with ``schema``, validating it first because Spark would fill missing columns with nulls."""
    actual_types = {
        field.name: field.dataType.simpleString()
        for field in spark.read.parquet(path).schema
    }
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    return spark.read.schema(schema).parquet(path)


def read_validated_per_file(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet from multiple producers with ``schema``, failing on the first file missing a queried column.

    Spark fills missing columns with a sentinel value instead of nulls, so no footer has to be read twice.
    """

    def validate_column(field: StructField) -> Column:
        is_missing = col(field.name) == expr(_MISSING_COLUMN_SENTINELS[field.dataType])
        error = raise_error(lit(f"a file in {path} lacks the column {field.name}"))
        return when(is_missing, error).otherwise(col(field.name)).alias(field.name)

    def with_sentinel_default(field: StructField) -> StructField:
        return StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]},
        )

    return (
        reader.schema(StructType(list(map(with_sentinel_default, schema))))
        .parquet(path)
        .select(*map(validate_column, schema))
    )


@dataclass(frozen=True)
class Input:
    """An input dataset in the source folder, stored as ``<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, source_dir: str) -> str:
        """Return the path of this input under ``source_dir``."""
        return f"{str(source_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read all rows of this input after validating its schema."""
        return read_validated(spark, self.path(source_dir), self.schema)


TRANSACTIONS = Input("raw_transactions", schemas.TRANSACTIONS)
CUSTOMERS = Input("raw_customers", schemas.CUSTOMERS)
DELIVERIES = Input("new_transactions", schemas.DELIVERIES)
PRIVACY_REQUESTS = Input("privacy_requests", schemas.PRIVACY_REQUESTS)
REGION_GRANTS = Input("region_grants", schemas.REGION_GRANTS)
COST_SCENARIOS = Input("cost_scenarios", schemas.COST_SCENARIOS)
