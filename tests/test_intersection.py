import random

import pytest

from strandwork.jobs.intersection import intersect_files
from strandwork.operators.bed import MalformedLineError
from tests.support import (
    bed_line,
    rows,
    settings,
    list_visible_names,
    write_text_files,
    written_lines,
)

_rng = random.Random(5)
LEFT_INTERVALS = [
    (_rng.choice(["chr2", "chr10"]), start, start + _rng.randrange(-3, 40), '"quoted"')
    for start in _rng.choices(range(-50, 1200), k=300)
]
RIGHT_INTERVALS = [
    (chrom, start, start + 60)
    for chrom in ("chr2", "chr10")
    for start in range(-40, 1200, 170)
]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    files = {
        "first.bed": [
            *(bed_line(*record) for record in LEFT_INTERVALS * 2),
            "chr2\t1\t900",
        ],
        "second.bed": [
            "",
            *(bed_line(*record, strand="-") for record in RIGHT_INTERVALS),
        ],
    }
    folder = write_text_files(tmp_path, files)
    return f"{folder}/first.bed", f"{folder}/second.bed"


def test_overlaps_are_deduplicated_and_sorted_across_part_files(
    spark, inputs, output, tiny_splits
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        intersect_files(spark, *inputs, output, 10)
    expected = {
        (chrom, start, end, name)
        for chrom, start, end, name in LEFT_INTERVALS
        if any(
            chrom == c and max(start, a) <= min(end, b) for c, a, b in RIGHT_INTERVALS
        )
    }
    assert len(list_visible_names(output)) > 1
    assert written_lines(output) == [bed_line(*record) for record in sorted(expected)]
    assert rows(spark.read.parquet(f"{output}/_quarantine")) == [
        (inputs[0], 601, "chr2\t1\t900", "region_only"),
        (inputs[1], 1, "", "blank"),
    ]


def test_strict_mode_rejects_malformed_record(spark, inputs, output):
    with pytest.raises(MalformedLineError, match="region_only"):
        intersect_files(spark, *inputs, output, strict=True)


def test_raises_if_output_exists(spark, inputs, tmp_path):
    with pytest.raises(FileExistsError):
        intersect_files(spark, *inputs, str(tmp_path))
