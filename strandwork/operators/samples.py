"""Sample metadata from the manifest: file paths and labels."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when, xxhash64

from strandwork.functions.arithmetic import ColumnOrName
from strandwork.plans.joins import materialize_lookup
from strandwork.sources.manifest import BED_PATH_COLUMN

LABEL_COLUMNS = ("subject_code", "diagnosis", "tumor_fraction")


def parse_sample_list(samples: str | Iterable[str] | None) -> list[str]:
    """Return sorted, distinct UUIDs from a comma-separated string or an iterable."""
    uuids = samples.split(",") if isinstance(samples, str) else samples or ()
    return sorted({uuid.strip() for uuid in uuids} - {""})


def filter_samples(
    manifest: DataFrame, samples: str | Iterable[str] | None
) -> DataFrame:
    """Filter to the given samples, or keep all if none are given. Unknown UUIDs are ignored."""
    uuids = parse_sample_list(samples)
    return manifest.filter(col("sample_uuid").isin(uuids)) if uuids else manifest


def distinct_sample_files(manifest: DataFrame) -> DataFrame:
    """Return distinct (``sample_uuid``, ``file_path``) pairs. Samples may share a file."""
    sample_files = manifest.select(
        "sample_uuid", col(BED_PATH_COLUMN).alias("file_path")
    )
    return sample_files.dropna().distinct()


def sample_labels(manifest: DataFrame) -> DataFrame:
    """Return one row per sample. A label is null unless it has one distinct non-null value."""
    label_aggs = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in LABEL_COLUMNS
    ]
    return (
        manifest.filter(col("sample_uuid").isNotNull())
        .groupBy("sample_uuid")
        .agg(*label_aggs)
    )


def sample_key(uuid: ColumnOrName = "sample_uuid") -> Column:
    """Hash a UUID to a 64-bit surrogate key, since full UUIDs would dominate k-mer shuffle size."""
    return xxhash64(uuid)


def sample_keys(samples: DataFrame) -> DataFrame:
    """Map each ``sample_key`` to its ``sample_uuid``. The query fails on a hash collision."""
    min_uuid = F.min("sample_uuid")
    max_uuid = F.max("sample_uuid")
    collision_error = raise_error(
        concat_ws(" ", lit("Two samples have the same key:"), min_uuid, max_uuid)
    )
    unique_uuid = (
        when(min_uuid == max_uuid, min_uuid)
        .otherwise(collision_error)
        .alias("sample_uuid")
    )
    return samples.groupBy(sample_key().alias("sample_key")).agg(unique_uuid)


def with_sample_uuid(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Replace ``sample_key`` with the matching ``sample_uuid``, placed as the first column."""
    other_columns = [name for name in df.columns if name != "sample_key"]
    uuid_lookup = materialize_lookup(sample_keys(samples))
    return df.join(uuid_lookup, "sample_key", "left").select(
        "sample_uuid", *other_columns
    )
