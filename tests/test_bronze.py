"""Tests for extracting archives and ingesting their files into the bronze layer."""

import hashlib
import os
import random
import zipfile
from collections import Counter, defaultdict

from hooplake.plans import bronze
from hooplake.queries import ingest, steps, streams
from hooplake.schemas import EXCLUDED_FILES
from hooplake.sources import archives, folders
from tests import brute_force
from tests.samples import SOURCE_ARCHIVES_SCHEMA, make_download, frame, utc, make_zip
from tests.support import assert_rows

JANUARY = utc(2026, 1, 5)
LATE_JANUARY = utc(2026, 1, 31, 23, 59, 59, 999_999)


def digest(content):
    return len(content), hashlib.sha256(content).hexdigest()


def ingest_and_read(spark, lake, *downloads):
    bronze.land_archives(frame(spark, SOURCE_ARCHIVES_SCHEMA, downloads), lake)
    return bronze.read_bronze(spark, lake).select("file_name", "content")


def test_batch_and_streaming_ingestion_match_python_reference(spark, any_dir):
    downloads = brute_force.table(any_dir, "source_archives")

    def get_expected_rows(excluded_files):
        ingested_files = brute_force.land(downloads, excluded_files)
        return [
            (*key, archive_id, *digest(content))
            for key, (archive_id, content) in ingested_files.items()
        ]

    assert_rows(
        ingest.land_monthly_archives(spark, any_dir), get_expected_rows(EXCLUDED_FILES)
    )
    assert_rows(
        streams.stream_archive_landing(spark, any_dir),
        get_expected_rows(EXCLUDED_FILES),
    )
    assert_rows(steps.land_bronze(spark, any_dir), get_expected_rows(()))


def test_archive_members_match_python_reference(spark, any_dir):
    expected_inventory, expected_members = [], []
    for row in brute_force.table(any_dir, "source_archives"):
        members = brute_force.read_archive_members(row["zip_bytes"])
        if members is None:
            expected_inventory.append(
                (row["archive_id"], 0, None, None, None, None, "unreadable")
            )
        names = [path.split("/")[-1] for path, _ in members or []]
        for member_no, (name, (path, content)) in enumerate(
            zip(names, members or []), start=1
        ):
            line_count = len(content.removesuffix(b"\n").split(b"\n")) if content else 0
            status = "name_clash" if names.count(name) > 1 else "ok"
            status = "excluded" if name in EXCLUDED_FILES else status
            expected_inventory.append(
                (
                    row["archive_id"],
                    member_no,
                    path,
                    name,
                    len(content),
                    line_count,
                    status,
                )
            )
            expected_members.append(
                (row["archive_id"], member_no, name, *digest(content))
            )
    assert_rows(ingest.archive_member_inventory(spark, any_dir), expected_inventory)
    assert_rows(steps.expand_archives(spark, any_dir), expected_members)
    assert_rows(
        steps.exclude_files(spark, any_dir),
        [m for m in expected_members if m[2] not in EXCLUDED_FILES],
    )


def test_newer_download_upserts_files_by_name(spark, lake):
    older_download = make_download(
        9,
        JANUARY,
        make_zip(
            [("a.csv", "old"), ("x/É &.csv", b"\xff\r\n"), ("Team Abbrev.csv", "")]
        ),
    )
    newer_download = make_download(
        1,
        LATE_JANUARY,
        make_zip([("x/a.csv", "draft"), ("a.csv", "new"), ("empty", "")]),
    )
    ingest_and_read(spark, lake, older_download)
    expected = [("a.csv", b"new"), ("É &.csv", b"\xff\r\n"), ("empty", b"")]
    assert_rows(ingest_and_read(spark, lake, newer_download), expected)
    assert_rows(ingest_and_read(spark, lake, older_download), expected)
    assert_rows(ingest_and_read(spark, lake, older_download, newer_download), expected)
    versions_df = bronze.list_bronze_versions(spark, lake).filter("file_name = 'a.csv'")
    assert_rows(
        versions_df.select("version_no", "size_bytes", "sha256", "is_current"),
        [
            (n, *digest(content), n == 3)
            for n, content in enumerate([b"old", b"draft", b"new"], 1)
        ],
    )


def test_file_versions_and_restore_match_python_reference(spark, any_dir):
    history = defaultdict(list)
    as_of = utc(2026, 2, 12)
    for row in brute_force.table(any_dir, "source_archives"):
        downloaded_at = row["downloaded_at"].replace(tzinfo=as_of.tzinfo)
        for member_no, (path, content) in enumerate(
            brute_force.read_archive_members(row["zip_bytes"]) or []
        ):
            if (name := path.split("/")[-1]) not in EXCLUDED_FILES:
                version = downloaded_at, row["archive_id"], member_no, *digest(content)
                history[row["feed"], f"{downloaded_at:%Y-%m}", name].append(version)
    expected_versions, expected_restores = [], []
    for file_key, versions in history.items():
        versions.sort()
        for version_no, (_, archive_id, _, *content) in enumerate(versions, 1):
            expected_versions.append(
                (
                    *file_key,
                    version_no,
                    archive_id,
                    *content,
                    version_no == len(versions),
                )
            )
        *_, target = [None, *(version for version in versions if version[0] <= as_of)]
        latest = versions[-1]
        outcome = {None: "no_earlier_version", latest: "unchanged"}.get(
            target, "restored"
        )
        _, archive_id, _, *content = target or latest
        replaced_sha256 = latest[-1] if outcome == "restored" else None
        expected_restores.append(
            (*file_key, outcome, archive_id, *content, replaced_sha256)
        )
    assert_rows(
        ingest.bronze_file_versions(spark, any_dir).drop("downloaded_at"),
        expected_versions,
    )
    assert_rows(ingest.bronze_restore(spark, any_dir), expected_restores)


def test_restore_persists_until_reverted_or_newer_download_is_ingested(spark, lake):
    def make_january_download(day, content):
        return make_download(
            day, utc(2026, 1, day), make_zip([("a.csv", content), ("b.csv", content)])
        )

    def restore_and_read(day, **filters):
        bronze.restore_bronze(spark, lake.bronze, utc(2026, 1, day), **filters)
        return bronze.read_bronze(spark, lake).select("file_name", "content")

    old_content = b"\xef\xbb\xbfold\r\n"
    ingest_and_read(spark, lake, make_january_download(9, "new"))
    ingest_and_read(
        spark,
        lake,
        make_january_download(1, old_content),
        make_january_download(1, old_content),
    )
    assert_rows(
        restore_and_read(1, file_name="a.csv"),
        [("a.csv", old_content), ("b.csv", b"new")],
    )
    assert_rows(
        ingest_and_read(spark, lake, make_january_download(9, "new")),
        [("a.csv", old_content), ("b.csv", b"new")],
    )
    assert_rows(restore_and_read(9), [("a.csv", b"new"), ("b.csv", b"new")])
    assert_rows(restore_and_read(5), [("a.csv", old_content), ("b.csv", old_content)])
    assert_rows(
        ingest_and_read(spark, lake, make_january_download(20, "last")),
        [("a.csv", b"last"), ("b.csv", b"last")],
    )
    assert bronze.list_bronze_versions(spark, lake).count() == 6


def test_reingesting_corrected_download_overwrites_its_files(spark, lake):
    ingest_and_read(
        spark, lake, make_download(1, JANUARY, make_zip([("a.csv", "wrong")]))
    )
    assert_rows(
        ingest_and_read(
            spark, lake, make_download(1, JANUARY, make_zip([("a.csv", "right")]))
        ),
        [("a.csv", b"right")],
    )


def test_corrupt_archive_is_skipped_and_quarantined_once(spark, lake):
    # Simulated failures: a corrupt member, a truncated file, an error page and empty or missing downloads.
    valid_zip = make_zip(
        [("good.csv", "fine"), ("bad.csv", "payload")], zipfile.ZIP_STORED
    )
    corrupt_zips = [
        valid_zip.replace(b"payload", b"PAYLOAD"),
        valid_zip[:-9],
        b"<html>",
        b"",
        None,
    ]
    downloads = [
        make_download(n, JANUARY, content)
        for n, content in enumerate([*corrupt_zips, make_zip([])])
    ]
    for _ in range(2):
        assert_rows(ingest_and_read(spark, lake, *downloads), [])
        quarantined_df = spark.read.parquet(lake.quarantine(bronze.UNREADABLE_FEED))
        assert_rows(
            quarantined_df.select("archive_id"),
            [(n,) for n in range(len(corrupt_zips))],
        )


def test_random_corruption_never_fails_job_or_returns_corrupt_content(spark):
    rng = random.Random(8)
    downloads = []
    for archive_id in range(3_000):
        codec = rng.choice(
            [
                zipfile.ZIP_STORED,
                zipfile.ZIP_DEFLATED,
                zipfile.ZIP_BZIP2,
                zipfile.ZIP_LZMA,
            ]
        )
        # Deliberately corrupt one byte of each archive.
        content = bytearray(make_zip([("é.csv", "a,b\n" * 9)], codec))
        content[rng.randrange(len(content))] = rng.randrange(256)
        downloads.append(make_download(archive_id, JANUARY, bytes(content)))
    members_df = archives.expand_archives(
        frame(spark, SOURCE_ARCHIVES_SCHEMA, downloads)
    )
    assert set(Counter(members_df.toArrow()["content"].to_pylist())) == {
        None,
        b"a,b\n" * 9,
    }


def test_members_larger_than_buffers_are_extracted_intact(spark, monkeypatch):
    monkeypatch.setattr(archives, "_CHUNK_BYTES", 7)
    monkeypatch.setattr(archives, "_BUFFER_BYTES", 50)
    files = [(f"{n}.csv", b"line\n" * n + b"end") for n in range(30)]
    downloads = [make_download(n, JANUARY, make_zip(files)) for n in range(2)]
    members_df = archives.expand_archives(
        frame(spark, SOURCE_ARCHIVES_SCHEMA, downloads).coalesce(1)
    )
    expected = [
        (n, name, content, content.count(b"\n") + 1)
        for n in range(2)
        for name, content in files
    ]
    assert_rows(
        members_df.select("archive_id", "file_name", "content", "line_count"), expected
    )


def test_scan_archives_derives_feed_from_directory_and_month_from_mtime(
    spark, lake, tmp_path
):
    zip_path = tmp_path / "downloads" / "north league" / "stats.zip"
    zip_path.parent.mkdir(parents=True)
    zip_path.write_bytes(make_zip([("a.csv", "1")]))
    os.utime(zip_path, (JANUARY.timestamp(),) * 2)
    bronze.land_archives(
        folders.scan_archives(spark, str(tmp_path / "downloads")), lake
    )
    bronze_df = bronze.read_bronze(spark, lake).select(*bronze.FILE_KEY, "body")
    assert_rows(bronze_df, [("north league", "2026-01", "a.csv", "1")])


def test_scan_archives_includes_empty_files_and_special_character_paths(
    spark, lake, tmp_path
):
    names = ["f/a.zip", "f/_new.zip", "_g/a.zip", "f/[1] {50%}*.zip", "f/empty.zip"]
    for index, name in enumerate(names):
        zip_path = tmp_path / "downloads" / name
        zip_path.parent.mkdir(parents=True, exist_ok=True)
        zip_path.write_bytes(b"" if "empty" in name else make_zip([(str(index), "")]))
    for _ in range(2):
        bronze.land_archives(
            folders.scan_archives(spark, str(tmp_path / "downloads")), lake
        )
    versions_df = bronze.list_bronze_versions(spark, lake).select("feed", "file_name")
    assert_rows(versions_df, [("f", "0"), ("f", "1"), ("_g", "2"), ("f", "3")])
    assert_rows(
        spark.read.parquet(lake.quarantine(bronze.UNREADABLE_FEED)).select("feed"),
        [("f",)],
    )


def test_scan_archives_filters_by_month(spark, tmp_path):
    mtimes = [
        utc(2025, 12, 31, 23, 59, 59),
        utc(2026, 1, 1),
        LATE_JANUARY,
        utc(2026, 2, 1),
    ]
    for index, mtime in enumerate(mtimes):
        (tmp_path / f"{index}.zip").write_bytes(make_zip([]))
        os.utime(tmp_path / f"{index}.zip", (mtime.timestamp(),) * 2)
    input_files = folders.scan_archives(spark, str(tmp_path), "2026-01").inputFiles()
    assert sorted(map(os.path.basename, input_files)) == ["1.zip", "2.zip"]
