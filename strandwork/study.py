"""Input tables for a sequencing study, loaded from stored tables or directly from text files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strandwork.functions.paths import fasta_stem, file_name
from strandwork.operators import bed
from strandwork.operators.genome import CHROMOSOME_FILES, Genome
from strandwork.operators.reads import parse_reads
from strandwork.operators.samples import (
    distinct_sample_files,
    filter_samples,
    sample_labels,
)
from strandwork.plans.names import distinct_names
from strandwork.plans.partitions import ensure_parallelism
from strandwork.sources.manifest import read_manifest
from strandwork.sources.storage import Storage
from strandwork.sources.tables import read_table
from strandwork.sources.text import find_files, missing_files, read_lines

log = logging.getLogger(__name__)

# Default file names for the annotation tracks.
TARGETS_FILE = "targets.bed"
EXCLUSIONS_FILE = "exclusions.bed"
GENES_FILE = "genes.bed"
PEAK_FILES = ("peaks_a.bed", "peaks_b.bed", "peaks_c.bed")

Locations = str | Iterable[str]


@dataclass
class Study:
    """A study's input tables and commonly used derived views.

    The tables are ``bed_lines`` (sample fragments), ``track_lines`` (annotations),
    ``reference_lines`` (the genome), ``read_lines`` (sample reads), ``screen_lines`` (known
    contaminants), ``sample_manifest`` and ``documents``. Only the tables a job reads are required.
    Each is resolved from ``frames``, ``text_files`` or ``table_folder``, in order of precedence.
    """

    spark: SparkSession
    frames: dict[str, DataFrame] = field(default_factory=dict)
    text_files: Mapping[str, list[str]] = field(default_factory=dict)
    table_folder: str | None = None
    _scans: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, source: StudySource) -> Study:
        """Return an existing study as is, or create one from a folder of ``NAME.parquet`` tables."""
        return (
            source
            if isinstance(source, Study)
            else cls(spark, table_folder=str(source))
        )

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Study:
        """Create a study from DataFrames that match the table schemas."""
        return cls(next(iter(tables.values())).sparkSession, tables)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        *,
        tables: str | None = None,
        manifest: str | None = None,
        samples: Locations | None = None,
        beds: Locations | None = None,
        tracks: Locations | None = None,
        reference: Locations | None = None,
        reference_rows: str | None = None,
        reads: Locations | None = None,
        screens: Locations | None = None,
    ) -> Study:
        """Create a study from text files, specified as file paths, folders or glob patterns.

        ``samples`` filters the manifest. ``reference_rows`` is a table written by
        ``load_reference_rows``, used instead of ``reference``. Unspecified inputs fall back to the
        ``tables`` folder. If neither ``tables`` nor ``beds`` is set, the BED files listed in the
        manifest are read.
        """
        locations_by_table = {
            "bed_lines": beds,
            "track_lines": tracks,
            "reference_lines": reference,
            "read_lines": reads,
            "screen_lines": screens,
        }
        files = {
            name: find_files(spark, locations)
            for name, locations in locations_by_table.items()
            if locations is not None
        }
        study = cls(spark, text_files=files, table_folder=tables)
        if reference_rows is not None:
            reference_df = spark.read.parquet(Storage(spark).literal(reference_rows))
            study.frames["reference_rows"] = reference_df
        if manifest is not None:
            study.frames["sample_manifest"] = read_manifest(spark, manifest)
        return (
            study.with_manifest(filter_samples(study.manifest(), samples))
            if samples
            else study
        )

    def with_manifest(self, manifest: DataFrame) -> Study:
        """Return a copy with a new manifest. BED text files it does not list are not read."""
        return replace(self, frames={**self.frames, "sample_manifest": manifest})

    def has(self, name: str) -> bool:
        """Return whether the study has a source for the table."""
        return self._is_given(name) or (
            name == "bed_lines" and self._is_given("sample_manifest")
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table, raising ``ValueError`` if it has no source."""
        if not self.has(name):
            raise ValueError(f"This job needs {name}, which the study was not given")
        if name in self.frames:
            return self.frames[name]
        if name not in self._scans:
            self._scans[name] = self._scan(name)
        return self._scans[name]

    def is_stored(self, name: str) -> bool:
        """Return whether the table is read from ``table_folder``."""
        return self.table_folder is not None and name not in {
            *self.frames,
            *self.text_files,
        }

    def files(self, name: str) -> DataFrame:
        """Return a line table's distinct ``file_path`` values without scanning text files."""
        if (paths := self._text_paths(name)) is None:
            return self.table(name).select("file_path").distinct()
        return self.spark.createDataFrame(
            pa.table({"file_path": pa.array(paths, pa.string())})
        )

    @cached_property
    def missing_bed_files(self) -> list[str]:
        """BED files listed in the manifest that do not exist. Logs a warning for each."""
        if self._is_given("bed_lines"):
            sample_files_df = distinct_sample_files(self.manifest())
            missing_df = sample_files_df.join(
                self.files("bed_lines"), "file_path", "left_anti"
            )
            missing_paths = distinct_names(missing_df, "file_path")
        else:
            missing_paths = missing_files(self.spark, self._listed_beds)
        for path in missing_paths:
            log.warning("The manifest lists a BED file that does not exist: %s", path)
        return missing_paths

    @cached_property
    def genome(self) -> Genome:
        """The reference genome, built from the chromosomes in the reference files."""
        if "reference_rows" in self.frames:
            return Genome.from_rows(self.frames["reference_rows"])
        if (paths := self._text_paths("reference_lines")) is None:
            return Genome.from_lines(self.table("reference_lines"))
        # Read only the chromosome files, since genome folders often contain large indexes too.
        chromosome_paths = [
            path for path in paths if path.rpartition("/")[2] in CHROMOSOME_FILES
        ]
        return Genome.from_lines(read_lines(self.spark, chromosome_paths))

    def manifest(self) -> DataFrame:
        """Return the sample manifest."""
        return self.table("sample_manifest")

    def labels(self) -> DataFrame:
        """Return each sample's subject, diagnosis and tumour fraction."""
        return sample_labels(self.manifest())

    def owned(self, df: DataFrame) -> DataFrame:
        """Inner join BED rows to their samples on ``file_path``, adding ``sample_uuid``.

        Rows from a file shared by several samples appear once per sample.
        """
        return df.join(distinct_sample_files(self.manifest()), "file_path")

    def fragments(self) -> DataFrame:
        """Return the placed records from all BED files, including files not in the manifest."""
        return bed.parse_placed_records(self.table("bed_lines"))

    def sample_fragments(self) -> DataFrame:
        """Return the fragments joined to their samples."""
        return self.owned(self.fragments())

    def track_lines(self, *tracks: str) -> DataFrame:
        """Return the lines of the named annotation files (all files by default)."""
        lines_df = self.table("track_lines")
        paths = self._text_paths("track_lines")
        if (
            tracks
            and paths
            and not any(path.rpartition("/")[2] in tracks for path in paths)
        ):
            raise FileNotFoundError(
                f"No annotation file is named {' or '.join(tracks)}"
            )
        return lines_df.filter(file_name().isin(*tracks)) if tracks else lines_df

    def features(self, *tracks: str) -> DataFrame:
        """Return placed records from the named tracks (all by default) with a ``track`` column."""
        features_df = bed.parse_placed_records(self.track_lines(*tracks))
        return features_df.withColumn("track", file_name()).drop("file_path")

    def reads(self, max_length: int | None = None) -> DataFrame:
        """Return upper-cased sequence lines from all read files, optionally filtered by length."""
        return parse_reads(ensure_parallelism(self.table("read_lines")), max_length)

    def read_samples(self) -> DataFrame:
        """Return the ``sample_uuid`` of each read file, including samples not in the manifest."""
        return self.files("read_lines").select(fasta_stem().alias("sample_uuid"))

    def _scan(self, name: str) -> DataFrame:
        if (paths := self._text_paths(name)) is not None:
            return read_lines(self.spark, paths)
        return read_table(self.spark, self.table_folder, name)

    def _is_given(self, name: str) -> bool:
        return (
            name in self.frames
            or name in self.text_files
            or self.table_folder is not None
        )

    def _text_paths(self, name: str) -> list[str] | None:
        if name == "bed_lines" and not self._is_given(name):
            return sorted(set(self._listed_beds).difference(self.missing_bed_files))
        return self.text_files.get(name)

    @cached_property
    def _listed_beds(self) -> list[str]:
        return distinct_names(distinct_sample_files(self.manifest()), "file_path")


StudySource = Study | str
