import pytest

from strandwork.catalog import discover_jobs
from strandwork.cli import build_parser, main
from tests.support import fasta_lines, rows, write_text_files, written_lines


def test_help_includes_docstring_summary_for_every_job(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_line_count_is_reported(spark, tmp_path, capsys):
    (tmp_path / "text.txt").write_bytes("banana\r\nAB\rá\n\nab\na".encode())
    assert main(["count_lines_in_files", f"{tmp_path}/text.txt"]) == 0
    assert capsys.readouterr().out == "Lines with a: 3, Lines with b: 2\n"


def test_positional_arguments_are_passed_to_job(spark, tmp_path, output, capsys):
    reads_dir = write_text_files(tmp_path / "reads", {"s.fa": ["AAAC", "A" * 151]})
    argv = ["count_kmers_in_files", reads_dir, "s", output, "2", "1", "1"]
    assert main(argv) == 0
    assert written_lines(f"{output}/s") == ["AA, 2"]
    assert main(argv) == 1
    assert "exists already" in capsys.readouterr().err


def test_job_on_text_files_writes_its_result(spark, tmp_path, output):
    genome_dir = write_text_files(
        tmp_path / "genome", {"chr1.fa": fasta_lines("x", "TAACCGTT", 3)}
    )
    main(
        [
            "find_motif_sites",
            "--reference",
            genome_dir,
            "--motifs",
            '{"AAC": 0}',
            "--result",
            output,
        ]
    )
    sites = rows(spark.read.parquet(output))
    assert sites == [("AAC", "chr1", 2, "+", 0), ("AAC", "chr1", 6, "-", 0)]


def test_job_on_tables_shows_a_preview(spark, data_folder, capsys):
    main(
        [
            "count_lines_with_letters",
            "--tables",
            f"{data_folder}/sf0.001",
            "--letters",
            "x",
        ]
    )
    assert "lines_with_x" in capsys.readouterr().out
