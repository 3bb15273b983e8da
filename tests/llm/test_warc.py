from __future__ import annotations

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from logloom.frames import materialize
from logloom.llm import queries
from logloom.llm.revisits import (
    IDENTICAL_PAYLOAD_PROFILE,
    deduplicate,
    resolve_revisits,
)
from logloom.llm.warc import read_archives, build_response_records, write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_test_df,
    sort_rows,
    read_sample_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def read_gzip_members(archive_dir):
    """Yield the WARC headers and content block of each gzip member, without using logloom's reader."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block.endswith(b"\r\n\r\n")
            )
            yield dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            ), block[:-4]
            remaining = decompressor.unused_data


def test_round_trip_restores_every_payload(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        "\r",
        "x\r\n",
        "x\r\n\r",
        "\r\n" * 5,
        "\n",
        "\ufeffx",
        "y" * (17 << 20),
    ]
    bodies += ["é" * 500] * 3 + [FAKE_WARC_HEADER * 50] * 2 + ["z" * 999] * 2
    rows = [(n, f"http://example.com/{n}", body) for n, body in enumerate(bodies)]
    rows += [
        (None, None, "é" * 500),
        (50, "http://example.com/a b\r\nWARC-Type: x", "ok"),
        rows[15],
        rows[17],
    ]
    write_archives(
        deduplicate(
            build_response_records(create_test_df(spark, rows, PAGES_SCHEMA), NOON)
        ),
        f"{tmp_path}/out",
        3,
    )

    resolved_rows = resolve_revisits(
        materialize(read_archives(spark, f"{tmp_path}/out"))
    ).collect()
    restored = [
        (row.page_id, hashlib.sha1((row.original or row).payload).digest())
        for row in resolved_rows
    ]
    expected = [
        (page_id, hashlib.sha1((html or "").encode()).digest())
        for page_id, _, html in rows
    ]
    assert sort_rows(restored) == sort_rows(expected)
    revisits = [
        (row.page_id, row.original.page_id)
        for row in resolved_rows
        if row.record_type == "revisit"
    ]
    assert sort_rows(revisits) == sort_rows(
        [(15, 17), (15, 17), (16, 17), (None, 17), (18, 19)]
    )
    assert {row.url for row in resolved_rows} >= {
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20x",
    }


def test_writes_one_record_per_gzip_member_with_updated_headers(spark, tmp_path):
    pages_df = create_test_df(
        spark,
        [(n, f"http://example.com/{n}", "x" * 1000) for n in (1, 2)],
        PAGES_SCHEMA,
    )
    responses_df = build_response_records(pages_df, NOON)
    write_archives(deduplicate(responses_df), f"{tmp_path}/out")
    records = {
        headers["WARC-Type"]: (headers, block)
        for headers, block in read_gzip_members(tmp_path / "out")
    }
    for headers, block in records.values():
        assert int(headers["Content-Length"]) == len(block)
        assert headers["WARC-Block-Digest"] == f"sha1:{hashlib.sha1(block).hexdigest()}"
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{hashlib.sha1(b'x' * 1000).hexdigest()}"
        )
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        response_block == revisit_block + b"x" * 1000
        and revisit["WARC-Profile"] == IDENTICAL_PAYLOAD_PROFILE
    )
    assert [
        revisit[f"WARC-Refers-To{suffix}"] for suffix in ("", "-Target-URI", "-Date")
    ] == [
        response["WARC-Record-ID"],
        "http://example.com/2",
        "2025-03-03T12:00:00Z",
    ]
    assert revisit["WARC-Record-ID"] not in {
        row.record_id for row in responses_df.collect()
    }
    with pytest.raises(FileExistsError):
        write_archives(responses_df, f"{tmp_path}/out")


def test_revisits_resolve_when_their_response_is_deduplicated_in_merged_crawl(
    spark, tmp_path
):
    for crawl_name, ids in {"first": (1, 2), "second": (3, 4)}.items():
        pages_df = create_test_df(
            spark,
            [(n, f"http://example.com/{n}", "x" * 1000) for n in ids],
            PAGES_SCHEMA,
        )
        write_archives(
            deduplicate(build_response_records(pages_df, NOON)),
            f"{tmp_path}/crawls/{crawl_name}",
        )
    write_archives(
        deduplicate(read_archives(spark, f"{tmp_path}/crawls/*")), f"{tmp_path}/merged"
    )
    resolved_df = resolve_revisits(
        materialize(read_archives(spark, f"{tmp_path}/merged"))
    ).select("page_id", "original")
    assert sorted(resolved_df.collect()) == [
        *((n, (4, b"x" * 1000)) for n in (1, 2, 3)),
        (4, None),
    ]


def test_record_id_match_takes_precedence_over_digest_match(spark):
    responses = [
        (1, "response", "a", None, "x"),
        (2, "response", "b", None, "x"),
        (3, "response", "c", None, None),
    ]
    expected_page_ids = {
        ("a", "x"): 1,
        ("a", None): 1,
        (None, "x"): 2,
        ("lost", "x"): 2,
        ("lost", "y"): None,
        (None, None): None,
    }
    revisits = [(9, "revisit", "r", *join_keys) for join_keys in expected_page_ids]
    schema = "page_id long, record_type string, record_id string, refers_to string, payload_digest string"
    records_df = create_test_df(spark, responses + revisits, schema)
    resolved_df = resolve_revisits(records_df, ["page_id"]).filter("page_id = 9")
    assert resolved_df.columns == [*records_df.columns, "original"]
    actual = resolved_df.select(
        "refers_to", "payload_digest", "original.page_id"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (*join_keys, page_id) for join_keys, page_id in expected_page_ids.items()
    )


def test_third_party_records_preserve_content_and_extra_headers(spark, tmp_path):
    block = bytes(range(256))
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-IP-Address:\r\n 192.0.2.1\r\nContent-Length: 256\r\n\r\n"
    empty_record = (
        b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "in.warc.gz").write_bytes(
        gzip.compress(empty_record + header + block + b"\r\n\r\n" + empty_record)
    )
    write_archives(
        deduplicate(read_archives(spark, f"{tmp_path}/in.warc.gz")), f"{tmp_path}/out"
    )
    actual = [
        (headers["WARC-Type"], headers.get("WARC-IP-Address"), data)
        for headers, data in read_gzip_members(tmp_path / "out")
    ]
    assert sort_rows(actual) == [("metadata", None, b"")] * 2 + [
        ("resource", "192.0.2.1", block)
    ]


@pytest.mark.parametrize(
    "content", [b"no archive", b"WARC/1.1\r\nContent-Length: 50\r\n\r\ncut off"]
)
def test_corrupt_archive_raises(spark, tmp_path, content):
    # Both files are corrupted on purpose.
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="BrokenArchive"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("copies", [0, 3])
def test_query_on_copies_of_sample_data(spark, tmp_path, copies):
    pages = read_sample_rows("pages", "page_id", "url", "html")
    rows = [(3 * i + n, url, html) for i, url, html in pages for n in range(copies)]
    create_test_df(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    max_id_by_html = {
        html: page_id for page_id, _, html in sorted(rows) if len(html.encode()) >= 1000
    }
    expected = [
        (i, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        + (
            ("response", None)
            if max_id_by_html.get(html, i) == i
            else ("revisit", max_id_by_html[html])
        )
        for i, _, html in rows
    ]
    assert sort_rows(
        queries.archived_pages(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)
