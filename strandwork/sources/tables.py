"""Schemas and readers for a study stored as Parquet tables.

A *line table* stores text files with one row per line. ``line_id`` is unique within the table and
defines the line order of each file, but may have arbitrary gaps. Row order is not guaranteed.
"""

from pyspark.sql import DataFrame, SparkSession

from strandwork.sources.storage import Storage

LINE_SCHEMA = "line_id bigint, file_path string, line_text string"
TIMED_LINE_SCHEMA = f"{LINE_SCHEMA}, written_at timestamp_ntz"
MANIFEST_SCHEMA = (
    "sample_uuid string, bed_file_path_selected_sample string, subject_code string, "
    "run_batch string, diagnosis string, tumor_fraction double"
)
SCHEMAS = {
    "bed_lines": TIMED_LINE_SCHEMA,
    "track_lines": LINE_SCHEMA,
    "reference_lines": LINE_SCHEMA,
    "read_lines": TIMED_LINE_SCHEMA,
    "screen_lines": LINE_SCHEMA,
    "sample_manifest": MANIFEST_SCHEMA,
    "documents": "text string",
}


def table_path(study_dir: str, name: str) -> str:
    """Return the path of the named table in a study directory."""
    return f"{study_dir}/{name}.parquet"


def read_table(spark: SparkSession, study_dir: str, name: str) -> DataFrame:
    """Read a table from a study directory using its declared schema."""
    path = Storage(spark).literal(table_path(study_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(path)
