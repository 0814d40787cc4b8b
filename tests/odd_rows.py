"""Synthetic malformed and edge-case rows to add to a regular study in tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strandwork.sources.tables import SCHEMAS
from tests.support import bed_line, fasta_lines, mirror, random_dna

INT32_MAX = 2**31 - 1
# Block size, in positions, used by sweep-line operations over a chromosome.
BOUNDARY_POSITION = 2**18
CHROMOSOME = (
    random_dna(1020, "left")
    + "TTGACAGGTAccggNNNnnRy"
    + random_dna(3200, "right", "ACGTACGTacgt")
)
CONTAMINANT = random_dna(1300, "contaminant")
READ = CHROMOSOME[1100:2500].upper()

# Synthetic BED lines: some are malformed, others are unusual but valid.
MALFORMED_BED_LINES = [
    None,
    "",
    "#chr21\t5\t9\tn\t0\t+",
    "track name=x",
    "chr21 5 9",
    "chr21\t5",
    "chr21\t5\t90",
    "chr21\t5\t90\tn\t0",
    "chr21\t+5\t0090\t\t-0\t",
    '\t5\t90\t"é\t1\t-\textra\t',
    *(
        bed_line("chr21", start, 90)
        for start in (" 5", "5 ", "5.0", "1e1", "", "-", "٥", INT32_MAX + 1)
    ),
    bed_line("chr21", 5, 90, score="."),
]
BOUNDARY_BED_LINES = [
    *(
        bed_line("chr21", *bounds)
        for bounds in [(-9, -2), (-9, 3), (0, 0), (9, 8), (1, 1), (50, 51)]
    ),
    *(
        bed_line("chr21", *bounds, strand="-")
        for bounds in [(2048, 2049), (1500, 4300), (4241, 4241)]
    ),
    *(
        bed_line("edge", BOUNDARY_POSITION + a, BOUNDARY_POSITION + b)
        for a, b in [(-9, -1), (0, 5), (-3, 2), (6, 9)]
    ),
    bed_line("chr21", INT32_MAX - 20, INT32_MAX),
    bed_line("chr21", -INT32_MAX - 1, -INT32_MAX),
]
PILEUP_BED_LINES = [
    bed_line("chr21", 700 + n % 7, 860 + n % 3, f"n{n % 30}") for n in range(60)
]

EDGE_CASE_FILES = {
    "bed_lines": {
        "/odd/one.bed": [
            *MALFORMED_BED_LINES,
            *BOUNDARY_BED_LINES,
            *PILEUP_BED_LINES,
            bed_line("edge", 7, 2 * BOUNDARY_POSITION + 5),
        ],
        "/odd/two dirs/one.bed": [*BOUNDARY_BED_LINES, *PILEUP_BED_LINES[:9]],
        "/odd/unreadable.bed": [None],
    },
    "track_lines": {
        f"/odd/{track}.bed": [
            *MALFORMED_BED_LINES,
            *BOUNDARY_BED_LINES[offset::2],
            *PILEUP_BED_LINES[offset::5],
        ]
        for offset, track in enumerate(
            ("targets", "exclusions", "genes", "peaks_a", "peaks_b")
        )
    },
    "reference_lines": {
        "/odd/chr21.fa": [
            *fasta_lines("other name", CHROMOSOME[:1025], 41),
            "",
            "AC>GT",
            CHROMOSOME[1025:],
        ],
        "/odd/chr23.fa": [">chr23"],
        "/odd/chr1.fasta": ["ACGT"],
    },
    "read_lines": {
        "/odd/odd-1.fa": [
            None,
            "",
            " ",
            "\t>a b",
            "ac",
            "ac",
            "ac",
            " @x",
            READ,
            mirror(READ),
        ],
        "/odd/again/odd-1.fa": [READ.lower(), *["G" * 151, "ACGTéACGTN" * 4] * 3],
        "/odd/foreign.fa": [
            CONTAMINANT[990:],
            *[READ[:60] + mirror(READ[60]) + READ[61:70]] * 3,
        ],
        "/odd/odd-2": [
            *[
                "@cut",
                "ACGT",
                "@whole entry",
                "acgtn",
                "+",
                "@!5I~",
                "@null",
                None,
                "+",
                "",
            ],
            "N"
            + READ[1:255]
            + mirror(READ[255])
            + READ[256:1023]
            + "N"
            + READ[1024:-1]
            + "N",
            *(
                READ[:pos] + mirror(READ[pos]) + READ[pos + 1 : 400]
                for pos in (160, 179, 180, 199)
            ),
            "CAT" * 30,
        ],
        "/odd/no-reads.fa": [">only a header"],
    },
    "screen_lines": {
        "/odd/screen.fa": ["ACGT", *fasta_lines("odd one", CONTAMINANT, 1100), ";x"]
    },
}
EDGE_CASE_MANIFEST = [
    ("odd-1", "/odd/one.bed", "donor", "b02", "case"),
    ("odd-1", "/odd/two dirs/one.bed", "donor", None, None),
    ("odd-2", "/odd/one.bed", "donor", "b01", "control"),
    ("odd-2", "/odd/one.bed", "donor", "b01", "control"),
    ("odd-3", "/odd/unreadable.bed", "donor", "b02", "case"),
    ("odd-3", None, "another donor", "b02", "control"),
    (None, "s3://bucket.example/one.bed?version=1", None, "b02", None),
]
EDGE_CASE_DOCUMENTS = [None, "", "a\r\nb\rab\n\nA", "á\u2028b"]


def write_study_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy a study's tables, prepending the edge-case rows to each."""
    manifest_columns = (
        "sample_uuid bed_file_path_selected_sample subject_code run_batch diagnosis"
    )
    edge_case_rows = {
        "sample_manifest": [
            dict(zip(manifest_columns.split(), row)) for row in EDGE_CASE_MANIFEST
        ],
        "documents": [{"text": text} for text in EDGE_CASE_DOCUMENTS],
    }
    for name, files in EDGE_CASE_FILES.items():
        lines = [(path, text) for path, texts in files.items() for text in texts]
        edge_case_rows[name] = [
            {"line_id": -(2**62) + index**7, "file_path": path, "line_text": text}
            for index, (path, text) in enumerate(lines)
        ]
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(edge_case_rows[name][::-1], table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), target_dir / f"{name}.parquet"
        )
