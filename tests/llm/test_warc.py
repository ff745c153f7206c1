"""Tests for range reads of packages from our writer and ``zipfile``. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import zipfile

import pytest

from tests.llm.support import collect_by_id, random_text, create_df
from tickwright.llm.queries import archive_round_trip
from tickwright.llm.warc.reader import list_packages, read_package_index, read_records
from tickwright.llm.warc.records import build_gzipped_record
from tickwright.llm.warc.writer import write_packages
from tickwright.llm.warc.zip_ranges import chunks, iter_members, open_archive

PAGES_SCHEMA = "page_id long, url string, html string"


def test_round_trip_with_revisit_records(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    htmls = [
        None,
        "",
        adversarial_html,
        adversarial_html,
        random_text(0, 200_000),
        adversarial_html,
        *(random_text(n, 50) for n in range(9)),
    ]
    rows = [
        (i, f"http://a.test/{i}\r\nX: ü" if i else None, html)
        for i, html in enumerate(htmls)
    ]
    pages = (
        create_df(spark, PAGES_SCHEMA, rows)
        .selectExpr("*", "'extra' AS digest")
        .repartition(2)
    )
    packages = write_packages(pages, str(tmp_path), package_bytes=1500)
    assert packages.count() > 3
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("*.wacz")
    )
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")

    index = read_package_index(list_packages(spark, str(tmp_path)))
    rows_by_id = collect_by_id(read_records(index), "page_id")
    assert [rows_by_id[i].payload for i in range(len(htmls))] == [
        (html or "").encode() for html in htmls
    ]
    revisits = {
        i: row.refers_to
        for i, row in rows_by_id.items()
        if row.record_type == "revisit"
    }
    assert revisits == {0: 1, 2: 5, 3: 5}
    assert [rows_by_id[i].url for i in (0, 1)] == [
        "about:blank",
        "http://a.test/1%0D%0AX:%20%C3%BC",
    ]
    filtered_rows = read_records(
        index, index.where("url LIKE 'http://a.test/3%'")
    ).collect()
    assert [row.payload for row in filtered_rows] == [adversarial_html.encode()]


def test_null_ids_duplicate_rows_and_small_payloads(spark):
    rows = [
        (None, "u", "long"),
        (4, "u", "long"),
        (4, "u", "long"),
        (1, "u", "x"),
        (2, "u", "x"),
    ]
    packages = write_packages(create_df(spark, PAGES_SCHEMA, rows), min_revisit_bytes=2)
    actual = (
        read_records(read_package_index(packages))
        .select("page_id", "refers_to")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (1, None),
        (2, None),
        (4, None),
        (4, None),
        (None, 4),
    ]


def test_empty_input(spark):
    assert (
        read_records(
            read_package_index(write_packages(create_df(spark, PAGES_SCHEMA, [])))
        ).collect()
        == []
    )


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_reads_standard_and_zip64_central_directories(tmp_path, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {
        "first": b"1" * 50,
        "empty": b"",
        "dir/ñ": b"xy" * 3_000_000,
        "last": b"tiny",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if "/" in name else None
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (limit == 10)
    with open_archive(str(tmp_path / "a.zip")) as file:
        assert {
            member.name: b"".join(chunks(file, member)) for member in iter_members(file)
        } == contents


@pytest.mark.parametrize("kept", [slice(0), slice(-5), slice(9, None)])
def test_rejects_truncated_package(tmp_path, kept):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.writestr("member", b"content")
    # Truncate the file to simulate corruption.
    (tmp_path / "b.zip").write_bytes((tmp_path / "a.zip").read_bytes()[kept])
    with open_archive(str(tmp_path / "b.zip")) as file, pytest.raises(ValueError):
        list(iter_members(file))


def test_reads_gzipped_indexes_and_unindexed_archives(spark, tmp_path):
    def make_record(url, record_type="resource"):
        return build_gzipped_record(
            {"WARC-Type": record_type, "WARC-Target-URI": url}, url.encode() * 9000
        )

    entry = {
        "url": "b",
        "filename": "one.warc.gz",
        "offset": str(len(make_record("a"))),
    }
    index_line = f"b 20200101 {json.dumps(entry | {'length': len(make_record('b'))})}\n"
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.writestr("archive/one.warc.gz", make_record("a") + make_record("b"))
        package.writestr(
            "indexes/i.cdx.gz",
            gzip.compress(b"!meta 0 {}\n") + gzip.compress(index_line.encode()),
        )
        package.writestr(
            "archive/two.warc.gz",
            make_record("i", "warcinfo") + make_record("c") + make_record("d"),
        )
        package.writestr(
            "archive/three.warc", gzip.decompress(make_record("e") + make_record("f"))
        )
    rows_by_url = collect_by_id(
        read_records(read_package_index(list_packages(spark, str(tmp_path)))), "url"
    )
    assert {url: row.payload for url, row in rows_by_url.items()} == {
        url: url.encode() * 9000 for url in "bcdef"
    }


def test_sample_payload_lengths_and_digests(spark, sample):
    rows_by_id = collect_by_id(archive_round_trip(spark, sample), "page_id")
    for page in spark.read.parquet(f"{sample}/pages.parquet").collect():
        payload = page.html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows_by_id[page.page_id][1:3] == (len(payload), digest)
