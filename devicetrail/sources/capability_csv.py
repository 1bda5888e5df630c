"""Reader for capability records in CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.types import StringType, StructField, StructType

from devicetrail.filesystem import Location
from devicetrail.functions.capabilities import STANDARD_CAPABILITIES, cast_capability
from devicetrail.functions.text import non_empty

# Standard CSV: quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_capability_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read capability records, resolving columns by name regardless of their order.

    All columns are read as strings, because schema inference would parse version 13.10 as 13.1.
    Standard capabilities are then cast to their types. Files with mismatched headers are rejected.

    ``line_breaks`` allows multiline values but requires each file to be read by a single task.
    Disable it to make a large file splittable; files are then rejected if a line ends inside quotes.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, recursiveFileLookup=True, enforceSchema=False
    )
    path = Location(spark, path).require().path
    header = reader.csv(path).columns
    if missing := [name for name in STANDARD_CAPABILITIES if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    if not line_breaks:
        lines = spark.read.text(path, recursiveFileLookup=True)
        if not lines.filter(regexp_count("value", lit('"')) % 2 == 1).isEmpty():
            raise ValueError(f"{path} cannot be split, as a cell may hold a line break")
    schema = StructType([StructField(name, StringType()) for name in header])
    return cast_capability_records(
        reader.schema(schema).csv(path, multiLine=line_breaks)
    )


def cast_capability_records(raw_df: DataFrame) -> DataFrame:
    """Cast flags to booleans and resolutions to integers. Empty or invalid values become null."""
    return raw_df.withColumns(
        {name: cast_capability(name, non_empty(name)) for name in STANDARD_CAPABILITIES}
    )
