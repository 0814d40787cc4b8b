"""Test helpers: small study builders, output readers and pure-Python reference implementations."""

import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandwork import Study
from strandwork.sources.tables import MANIFEST_SCHEMA, TIMED_LINE_SCHEMA

Files = Mapping[str, Sequence[str | None]]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_dataframe(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing fields with nulls."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_line_table(spark: SparkSession, files: Files) -> DataFrame:
    """Build a line table from files, with rows in random order and varying gaps between IDs."""
    rng, line_id, lines = random.Random(0), -5, []
    for path, texts in files.items():
        for text in texts:
            line_id += rng.choice([1, 1, 1, 1, 1, 7, 2**17, 2**41])
            lines.append((line_id, path, text))
    rng.shuffle(lines)
    return make_dataframe(spark, TIMED_LINE_SCHEMA, lines)


def make_study(
    spark: SparkSession, manifest: Iterable[Sequence] = (), **tables: Files
) -> Study:
    """Build a study from manifest rows and a path-to-lines mapping for each line table."""
    return Study.from_frames(
        sample_manifest=make_dataframe(spark, MANIFEST_SCHEMA, manifest),
        **{name: make_line_table(spark, files) for name, files in tables.items()},
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting ``columns``."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def bed_line(chrom: str, start: int, end: int, name="n", score=0, strand="+") -> str:
    return "\t".join(map(str, (chrom, start, end, name, score, strand)))


def fasta_lines(name: str, bases: str, width: int = 50) -> list[str]:
    return [
        f">{name}",
        *(bases[start : start + width] for start in range(0, len(bases), width)),
    ]


def write_text_files(directory: Path, files: Files) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def written_lines(path: str | Path) -> list[str]:
    """Read lines from a file, or from a directory's part files in filename order."""
    parts = sorted(Path(path).glob("part-*")) if Path(path).is_dir() else [Path(path)]
    return [line for part in parts for line in part.read_text().split("\n")[:-1]]


def list_visible_names(directory: str | Path) -> list[str]:
    return sorted(
        path.name for path in Path(directory).iterdir() if path.name[0] not in "._"
    )


def random_dna(length: int, seed: object, alphabet: str = "ACGT") -> str:
    return "".join(random.Random(str(seed)).choices(alphabet, k=length))


def mirror(bases: str) -> str:
    return bases.translate(str.maketrans("ACGTacgt", "TGCAtgca"))[::-1]


def valid_kmers(bases: str, k: int) -> list[str]:
    kmers = (bases[start : start + k].upper() for start in range(len(bases) - k + 1))
    return [kmer for kmer in kmers if not kmer.strip("ACGT")]


def canonical_kmers(bases: str, k: int) -> list[str]:
    return [min(kmer, mirror(kmer)) for kmer in valid_kmers(bases, k)]


def text_kmer_counts(sequences: Iterable[str], k: int) -> Counter:
    """Count all substrings of length ``k``; shorter non-empty sequences are counted whole."""
    return Counter(
        bases[start : start + k]
        for bases in filter(None, sequences)
        for start in range(max(1, len(bases) - k + 1))
    )


def connected_components(vertices: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_vertex = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if component_by_vertex[src] is not component_by_vertex[dst]:
            merged = component_by_vertex[src] | component_by_vertex[dst]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_vertex.values()))
