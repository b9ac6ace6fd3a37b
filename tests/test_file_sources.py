"""Tests for reading text files and zip archives. The malformed lines and corrupt archives are synthetic."""

import bz2
import gzip
import io
import random
import zipfile
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from shrinkfit.plans import ingest
from shrinkfit.queries import shared_sql as sql
from shrinkfit.queries.exploration import scan_zip_member
from shrinkfit.sources.archives import read_archives, unpack_archives
from shrinkfit.sources.delimited import read_lines, stream_lines
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.raw_files import read_raw_files
from shrinkfit.sources.tables import read_table
from shrinkfit.streaming import intake
from tests import awkward_data, brute_force
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def archive_folder(landing):
    for i, archive in enumerate(awkward_data.tables()["rating_archives"].to_pylist()):
        (landing / f"export-{i}.zip").write_bytes(archive["zip_bytes"] or b"")
    return str(landing)


def expected_lines(data_dir):
    archives = pq.read_table(f"{data_dir}/rating_archives.parquet").to_pylist()
    return sorted(
        (a["archive_id"], *line)
        for a in archives
        for line in brute_force.read_archive_lines(a["zip_bytes"]) or []
    )


def test_lines_are_tagged_with_relative_file_path(spark, landing):
    (landing / "a+b é%20.dat").write_bytes(b"one\r\n\rthree")
    (landing / "large").mkdir()
    (landing / "large" / "part-1").write_text("four\n")
    assert collect_sorted_tuples(read_lines(spark, str(landing))) == [
        ("a+b é%20.dat", ""),
        ("a+b é%20.dat", "one"),
        ("a+b é%20.dat", "three"),
        ("large/part-1", "four"),
    ]
    assert collect_sorted_tuples(
        read_lines(spark, str(landing / "large" / "part-1"))
    ) == [("part-1", "four")]


def test_quarantine_and_file_stats_preserve_nested_file_paths(spark, landing, tmp_path):
    names = ["2021/01/a.dat", "2021/01/b.dat"]
    (landing / "2021" / "01").mkdir(parents=True)
    for name in names:
        (landing / name).write_text("broken\n")
    ingest.load_rating_files(spark, str(landing), str(tmp_path / "batch"))
    intake.start_loading_files(
        stream_lines(spark, str(landing)), str(tmp_path / "stream")
    ).awaitTermination()

    quarantine_df = OutputFolder(spark, tmp_path / "batch").read("bad_lines")
    for df in (quarantine_df, intake.read_file_stats(spark, str(tmp_path / "stream"))):
        assert [name for name, *_ in collect_sorted_tuples(df)] == names


def test_load_rating_files_is_idempotent(spark, landing, tmp_path):
    (landing / "r.dat").write_text(
        "1::2::3.5::4\n1::2::3.5::4\n 5\t6\tNA\t\n \n1::2::3\n1::2::x::4\n"
    )
    for _ in range(2):
        ingest.load_rating_files(spark, str(landing), str(tmp_path / "out"))
    output = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_tuples(output.read("ratings")) == [
        ("r.dat", 1, 2, 3.5, 4),
        ("r.dat", 1, 2, 3.5, 4),
        ("r.dat", 5, 6, None, None),
    ]
    assert collect_sorted_tuples(output.read("bad_lines")) == [
        ("r.dat", "bad_number", "1::2::x::4"),
        ("r.dat", "blank", " "),
        ("r.dat", "field_count", "1::2::3"),
    ]


def test_valid_and_malformed_lines_come_from_single_scan(spark, landing):
    (landing / "r.dat").write_text("1::2::3.5::4\nbroken\n")
    tables = ingest.build_rating_line_tables(read_lines(spark, str(landing)))
    (landing / "r.dat").write_text("changed afterwards\n")
    assert collect_sorted_tuples(tables["ratings"]) == [("r.dat", 1, 2, 3.5, 4)]
    assert collect_sorted_tuples(tables["bad_lines"]) == [
        ("r.dat", "field_count", "broken")
    ]


def test_load_movie_files_preserves_titles(spark, landing, tmp_path):
    (landing / "m.dat").write_text(
        '6::"Quoted" Café, The (1999)::Drama\n7::Odd::Name (2000)::Drama\n11::"Open (1991)\nx\n'
    )
    assert collect_sorted_tuples(
        ingest.load_movie_files(spark, str(landing), str(tmp_path / "out")).drop(
            "file_name"
        )
    ) == [
        (None, "", "", None),
        (6, '"Quoted" Café, The (1999)', "Drama", 1999),
        (7, "Odd", "Name (2000)::Drama", None),
        (11, '"Open (1991)', "", 1991),
    ]


@pytest.mark.parametrize("data", ["larger_tables", "awkward_tables"])
def test_archive_lines_match_standard_library(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert collect_sorted_tuples(scan_zip_member(spark, data_dir)) == expected_lines(
        data_dir
    )


@pytest.mark.parametrize("block_characters", [1, 50])
def test_unpacked_lines_are_independent_of_block_size(
    spark, awkward_tables, block_characters
):
    unpacked = unpack_archives(
        read_table(spark, awkward_tables, "rating_archives"),
        ["ratings.dat", "movies.dat"],
        block_characters,
    )
    assert collect_sorted_tuples(unpacked.lines) == expected_lines(awkward_tables)
    assert [
        archive_id for archive_id, _ in collect_sorted_tuples(unpacked.damaged)
    ] == [2, 3, 4, 5, 6]


def test_reads_small_and_large_archives_from_viewfs_mount(spark, landing):
    lines = [random.Random(seed).randbytes(20).hex() for seed in range(20_000)]
    for name, count in (("small.zip", 2), ("large.zip", len(lines))):
        with zipfile.ZipFile(landing / name, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("ratings.dat", "\n".join(lines[:count]))
            archive.comment = b"ends in a line feed\n"
    (landing / "empty.zip").touch()
    session = spark.newSession()
    session._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./in", landing.parent.as_uri()
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")

    chunks_df = read_archives(
        session, f"viewfs://archives/in/{landing.name}", max_whole_bytes=10_000
    )
    unpacked = unpack_archives(chunks_df, ["ratings.dat"], max_buffered_bytes=100_000)

    assert [
        line for *_, line in collect_sorted_tuples(unpacked.lines)
    ] == lines + lines[:2]
    assert [name for name, _ in collect_sorted_tuples(unpacked.damaged)] == [
        "empty.zip"
    ]


def build_zip(lines):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("ratings.dat", "\n".join(lines))
    return buffer.getvalue()


@pytest.mark.parametrize("max_whole_bytes", [0, 1_000, 10**7])
def test_chunks_reassemble_to_raw_bytes_regardless_of_file_extension(
    spark, landing, max_whole_bytes
):
    random_bytes = random.Random(0).randbytes(300_000)
    files = {
        f"noise{suffix}": random_bytes
        for suffix in (
            "",
            ".zip",
            ".GZ",
            ".bz2",
            ".zst",
            ".zstd",
            ".snappy",
            ".deflate",
        )
    }
    files |= {
        "real.gz": gzip.compress(random_bytes),
        "ends.txt": b"\n\r\n\n",
        "one byte": b"\0",
        "empty.gz": b"",
    }
    for name, content in files.items():
        (landing / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")

    rows = (
        read_raw_files(session, str(landing), max_whole_bytes)
        .orderBy("file_name", "piece")
        .collect()
    )
    chunks_by_file = groupby(rows, lambda row: (row.file_name, row.length))
    assert {
        name: b"".join(row.content or b"" for row in chunks)[:length]
        for (name, length), chunks in chunks_by_file
    } == files


@pytest.mark.parametrize("max_whole_bytes", [0, 10**7])
def test_non_zip_files_are_reported_as_damaged_and_valid_archives_load(
    spark, landing, tmp_path, max_whole_bytes
):
    random_bytes = random.Random(0).randbytes(50_000)
    non_zip_files = {
        "cut.tar.gz": gzip.compress(random_bytes)[:20_000],
        "cut.bz2": bz2.compress(random_bytes)[:20_000],
        "junk.zst": random_bytes,
    }
    non_zip_files["wrapped.zip.gz"] = gzip.compress(build_zip(["9::9::1::9"] * 50))
    for name, content in {
        "good.zip": build_zip(["1::2::3::4"]),
        "misnamed.gz": build_zip(["5::6::4::8"]),
        **non_zip_files,
    }.items():
        (landing / name).write_bytes(content)

    output = OutputFolder(spark, tmp_path / "out")
    loaded_df = ingest.ingest_archives(
        read_archives(spark, str(landing), max_whole_bytes), output
    )

    assert collect_sorted_tuples(loaded_df.select("user_id", "rating")) == [
        (1, 3.0),
        (5, 4.0),
    ]
    assert [
        name for name, _ in collect_sorted_tuples(output.read("damaged_archives"))
    ] == sorted(non_zip_files)


def test_large_archive_is_read_in_large_chunks(spark, landing):
    rng = random.Random(0)
    (landing / "large.zip").write_bytes(
        build_zip(rng.randbytes(100).hex() for _ in range(50_000))
    )
    chunks_df = read_archives(spark, str(landing), max_whole_bytes=1 << 20)
    n_chunks, mean_size = chunks_df.selectExpr(
        "count(*)", "avg(length(zip_bytes))"
    ).first()
    assert n_chunks > 1 and mean_size > 500_000


def test_zero_filled_file_respects_max_line_bytes(spark, landing):
    (landing / "reserved.zip").write_bytes(b"PK\n" + bytes(3_000_000))
    chunks_df = read_raw_files(
        spark, str(landing), max_whole_bytes=1_000, max_line_bytes=100_000
    )
    content = b"".join(row.content for row in chunks_df.orderBy("piece").collect())
    assert (
        content.startswith(b"PK\n") and max(map(len, content.split(b"\n"))) <= 100_000
    )


def test_ingest_archive_folder_builds_enriched_table_and_reconciles_row_counts(
    spark, awkward_tables, archive_folder, tmp_path
):
    schema = {
        "archive_id": "int64",
        "member": "string",
        "line_no": "int64",
        "raw_line": "string",
    }
    lines = expected_lines(awkward_tables)
    awkward_data.write(tmp_path, {"lines": awkward_data.table(schema, lines)})
    rating_lines_sql = sql.parse_rating_fields(
        "(FROM lines WHERE member LIKE '%ratings.dat')"
    )
    expected_sql = f"""
        WITH movies AS (
            FROM {sql.parse_movie_fields("(FROM lines WHERE member LIKE '%movies.dat')")}
            QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY archive_id DESC, member DESC, line_no DESC) = 1),
        ratings AS (SELECT {sql.RATING} FROM {rating_lines_sql} WHERE status = 'ok')
        FROM {sql.enrich_rows(sql.filter_valid("ratings"))}"""

    for _ in range(2):
        enriched_df = ingest.ingest_archive_folder(
            spark, archive_folder, str(tmp_path / "out")
        )

    assert_same_rows(enriched_df, run_sql(tmp_path, expected_sql))
    output = OutputFolder(spark, tmp_path / "out")
    n_quarantined = (
        output.read("bad_rating_lines").count() + output.read("invalid_ratings").count()
    )
    assert enriched_df.count() + n_quarantined == sum(
        member.endswith("ratings.dat") for _, member, _, _ in lines
    )
    damaged_names = [
        name for name, _ in collect_sorted_tuples(output.read("damaged_archives"))
    ]
    assert damaged_names == [f"export-{i}.zip" for i in range(5, 10)]
