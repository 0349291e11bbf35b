"""Tests for PDF and CSV ingestion. All files are synthetic, and some are deliberately corrupt."""

import importlib.util
import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from askfolio.operators.extraction import extract_pages, extract_text
from askfolio.plans import ingestion
from askfolio.plans.ingestion import ingest_documents, ingest_files, triage_files
from askfolio.sources.folders import read_folder
from askfolio.sources.pdf import UnreadablePdfError, parse_text_export, parse_with_pypdf
from askfolio.workspace import new_scratch_table_name
from tests.compare import assert_same_frames, assert_same_rows, collect_rows
from tests.doubles import RecordingParser, uninstalled_parser
from tests.odd_tables import make_pdf

VALID_PDF = make_pdf([["alpha"], [], ["beta"]])


def write_landing_file(landing_dir, name, content=VALID_PDF, year=2025):
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (datetime(year, 3, 9, 2, 15, 0, 700_000, UTC).timestamp(),) * 2)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "_hidden parent" / "landing zone"


@pytest.mark.parametrize("compress", [False, True])
def test_page_text_with_special_characters_round_trips(compress):
    pages = [["(a) \\ b) Tj", " €5 café ", "1\t2"], [], [""], ["endobj endstream"]]
    assert parse_text_export(make_pdf(pages, compress)) == [
        "\n".join(lines) for lines in pages
    ]


@pytest.mark.parametrize(
    ("sound", "broken"),
    [
        (b"/Kids [3 0 R", b"/Kids [2 0 R"),
        (b"/Kids [3 0 R", b"/Kids [4 0 R"),
        (b"/Contents 4 0 R", b"/Contents 0 0 R"),
        (b"/Length 5", b"/Length 2"),
        (b"/Root", b"/Boot"),
        (b"xref\n0", b"free\n0"),
        (b"(alpha) Tj", b"(alpha( Tj"),
    ],
)
def test_malformed_pdf_structure_is_reported_as_damaged(sound, broken):
    with pytest.raises(UnreadablePdfError) as exc_info:
        parse_text_export(VALID_PDF.replace(sound, broken))
    assert exc_info.value.reason == "damaged"


@pytest.mark.parametrize(
    "shown", [b"[(a) 1] TJ", b"<61626> Tj", b"(alpha)  '", b'1 2 (al) "', b"/Form12 Do"]
)
def test_undecodable_text_raises(shown):
    with pytest.raises(UnreadablePdfError, match="cannot read"):
        parse_text_export(VALID_PDF.replace(b"(alpha) Tj", shown))


def test_ingest_ignores_data_locality_when_listing_files(
    spark, landing, folder, monkeypatch
):
    conf_key = "spark.sql.sources.ignoreDataLocality"
    stream_folder = ingestion.stream_folder
    conf_values = []

    def stream_folder_spy(*args):
        conf_values.append(spark.conf.get(conf_key))
        return stream_folder(*args)

    monkeypatch.setattr(ingestion, "stream_folder", stream_folder_spy)
    write_landing_file(landing, "a/leave.pdf")
    ingest_files(
        spark, str(landing), folder, raw_table := new_scratch_table_name(spark, "raw")
    )
    assert (conf_values, spark.conf.get(conf_key), spark.table(raw_table).count()) == (
        ["true"],
        "false",
        1,
    )


def test_ingest_handles_colons_in_paths(spark, landing, folder):
    names = ["a/Policy: leave.pdf", "b: c/plain.pdf"]
    for name in names:
        write_landing_file(landing, name)
    tables = new_scratch_table_name(spark, "raw"), new_scratch_table_name(
        spark, "documents"
    )
    assert ingest_documents(spark, str(landing), folder, *tables).isEmpty()
    texts_df = spark.table(tables[1]).select("path", "pdf_text")
    assert sorted(texts_df.collect()) == [(name, "alpha\n\nbeta") for name in names]


@pytest.mark.skipif(
    not importlib.util.find_spec("pypdf"), reason="pypdf is not installed"
)
def test_pypdf_returns_the_same_page_count():
    assert len(parse_with_pypdf(VALID_PDF)) == 3


def test_each_file_is_parsed_once_with_a_downstream_filter(odd, journal):
    files = odd("pdf_files")
    extract_pages(files, RecordingParser(journal)).filter("page_text != ''").collect()
    assert len(journal) == files.count()


def test_missing_parser_fails_the_job(odd):
    with pytest.raises(PythonException, match="made_up_pdf_library"):
        extract_text(odd("pdf_files"), uninstalled_parser).collect()


@pytest.mark.parametrize("wanted", ["true", "path LIKE 'a/%'", "path LIKE 'b/%'"])
def test_triage_routes_each_file_to_one_table_with_content_intact(odd, folder, wanted):
    files = odd("pdf_files").filter(wanted)
    accepted_df, quarantined_df = triage_files(files, folder)
    assert_same_frames(accepted_df, files.filter("path NOT LIKE 'b/%'"))
    assert_same_frames(quarantined_df, files.filter("path LIKE 'b/%'"))


def test_read_folder_returns_relative_paths_and_utc_timestamps(spark, landing):
    for name in ["a/b [1]%20.pdf", "a/c.PDF", "a/_d.pdf", ".e/f.pdf"]:
        write_landing_file(landing, name)
    write_landing_file(landing, "empty.pdf", b"")
    expected = [
        ("a/b [1]%20.pdf", datetime(2025, 3, 9, 2, 15), len(VALID_PDF), VALID_PDF)
    ]
    assert_same_rows(collect_rows(read_folder(spark, f"{landing}/")), expected)


def test_restart_loads_only_new_paths_regardless_of_modification_time(
    spark, landing, folder
):
    table = new_scratch_table_name(spark, "raw")
    for run_no, (name, year) in enumerate(
        [("a.pdf", 2025), ("b.pdf", 1980), ("b.pdf", 2026)], 1
    ):
        write_landing_file(landing, name, year=year)
        ingest_files(spark, str(landing), folder, table, run_no=run_no)
    stored_df = spark.table(table).select("path", "ingest_run")
    assert sorted(stored_df.collect()) == [("a.pdf", 1), ("b.pdf", 2)]


def test_ingest_is_idempotent_and_reports_unreadable_files(
    spark, landing, folder, caplog
):
    write_landing_file(landing, "good.pdf")
    write_landing_file(landing, "cut.pdf", VALID_PDF[:50])
    tables = new_scratch_table_name(spark, "raw"), new_scratch_table_name(
        spark, "documents"
    )
    for _ in range(2):
        unreadable_df = ingest_documents(spark, str(landing), folder, *tables)
        assert [row.path for row in unreadable_df.collect()] == ["cut.pdf"]
        texts_df = spark.table(tables[1]).select("path", "pdf_text")
        assert sorted(texts_df.collect()) == [
            ("cut.pdf", None),
            ("good.pdf", "alpha\n\nbeta"),
        ]
    assert "1 files are unreadable" in caplog.text
