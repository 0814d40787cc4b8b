"""Reader for the CSV manifest that lists a study's samples and their BED files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from strandwork.sources.storage import Storage
from strandwork.sources.tables import MANIFEST_SCHEMA

# Columns required in every manifest header.
BED_PATH_COLUMN = "bed_file_path_selected_sample"
REQUIRED_COLUMNS = ("sample_uuid", BED_PATH_COLUMN)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest, matching columns by header name rather than position.

    Quoted fields may contain commas, doubled quotes and newlines. Empty fields and missing optional
    columns are null, and unknown columns are ignored.
    """
    raw_df = spark.read.csv(
        Storage(spark).literal(path), header=True, multiLine=True, escape='"'
    )
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(
            f"Manifest {path} lacks the column {' and '.join(missing_columns)}"
        )

    def cast_field(field):
        raw_value = (
            nullif(col(field.name), lit(""))
            if field.name in raw_df.columns
            else lit(None)
        )
        return raw_value.try_cast(field.dataType).alias(field.name)

    return raw_df.select(
        [cast_field(field) for field in StructType.fromDDL(MANIFEST_SCHEMA)]
    )
