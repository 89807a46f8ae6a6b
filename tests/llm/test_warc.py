import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from lakewright.llm import queries, warc_records
from lakewright.llm.warc import WarcReader, archive_pages, read_warc
from lakewright.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    read_records,
)
from tests.llm.support import (
    in_order,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import final_plan

DATE = "2024-07-01T00:00:00Z"
PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (5, "http://example.com/5", "<p>é😀</p>"),
    (3, "http://example.com/3", "<p>é😀</p>"),
    (3, "http://example.com/3", "<p>é😀</p>"),
    (-1, None, None),
    (7, "http://example.com/\r\nWARC-Type: forged", ""),
    (8, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    (9, "http://example.com/" + "long/" * 2000, generate_text(9, 400_000)),
    (None, "http://example.com/", "<p>é😀</p>"),
]
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  line\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    format_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "http://example.org/",
            "Content-Type": "application/http",
        },
        b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nno\r\n5;x\r\n page\r\n0\r\n\r\n",
    ),
    format_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "https://example.net/",
            "Content-Type": "application/http",
        },
        b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(b"packed"),
    ),
]
EXTERNAL_FILES = {
    "plain.warc": b"".join(EXTERNAL_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(EXTERNAL_RECORDS)),
    "skippable.warc.gz": b"".join(
        gzip_member(record, 3) for record in EXTERNAL_RECORDS
    ),
}


def expected_records(pages) -> list[tuple]:
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if page_id not in (canonical_id, None)
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return in_order(expected)


def read_in_process(path, schema: str, *filters: api.Filter) -> list[tuple]:
    reader = WarcReader(
        StructType.fromDDL(schema), {"path": f"file:{path}", "pushFilters": "true"}
    )
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_archive_deduplicates_payloads(spark, tmp_path, shuffled_joins, pages):
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == expected_records(pages)


def test_archived_pages_query_on_sample_data(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", ("page_id", "url", "html"))
    assert collect_sorted_rows(
        queries.archived_pages(spark, sample_dir)
    ) == expected_records(pages)


@pytest.mark.parametrize("level", [0, 3])
def test_split_reads_preserve_payloads_and_ignore_orphan_files(
    spark, tmp_path, settings, level
):
    pages_df = with_clashing_columns(
        spark.createDataFrame(PAGES, PAGE_SCHEMA)
    ).coalesce(1)
    archive_pages(
        pages_df,
        str(tmp_path),
        DATE,
        min_revisit_bytes=100,
        gzipLevel=level,
        splitBytes=1,
    )
    (archive,) = tmp_path.glob("*.warc*")
    content = (gzip.decompress if level else bytes)(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    (tmp_path / "pages-lost.warc").write_bytes(
        b"WARC/1.1\r\ncut off by a lost executor"
    )

    settings({"spark.sql.files.maxPartitionBytes": "1"})
    records_df = read_warc(spark, str(tmp_path)).withColumn(
        "part", spark_partition_id()
    )
    actual = collect_sorted_rows(
        records_df, "part", "record_type", "http_status", "date", "payload"
    )
    assert actual == [
        (partition_id, "response", 200, DATE, (page[2] or "").encode())
        for partition_id, page in enumerate(PAGES)
    ]


@pytest.mark.parametrize("name", EXTERNAL_FILES)
def test_reads_external_archives_and_detects_truncation(spark, tmp_path, name):
    (tmp_path / name).write_bytes(EXTERNAL_FILES[name])
    actual = read_in_process(
        tmp_path,
        "record_type string, http_status int, payload binary, headers map<string, string>",
    )
    expected = [
        ("warcinfo", None, b"info"),
        ("response", 404, b"no page"),
        ("response", 200, b"packed"),
    ]
    assert [row[:3] for row in actual] == expected
    assert ("x-note", "folded line") in actual[0][3]
    (tmp_path / name).write_bytes(EXTERNAL_FILES[name][:-9])
    with pytest.raises(CorruptArchiveError, match=name):
        read_in_process(tmp_path / name, "record_type string")


def test_pruned_and_filtered_payloads_are_not_decoded(spark, tmp_path, monkeypatch):
    (tmp_path / "a.warc").write_bytes(EXTERNAL_FILES["plain.warc"])
    decoded = []
    monkeypatch.setattr(
        warc_records, "split_http", lambda block: decoded.append(block) or (None, b"")
    )
    assert len(read_in_process(tmp_path, "record_type string")) == 3 and not decoded
    https_filter = api.StringStartsWith(("target_uri",), "https:")
    assert (
        len(read_in_process(tmp_path, "payload binary", https_filter))
        == len(decoded)
        == 1
    )


def test_skipped_gzip_member_is_not_decompressed():
    # Corrupt the end of the member so that fully decompressing it would fail.
    member = (
        gzip_member(
            format_record({"WARC-Type": "resource"}, generate_text(1, 9000).encode()), 3
        )[:-900]
        + b"\xff" * 900
    )
    records = read_records(
        io.BufferedReader(io.BytesIO(member * 2)), 0, 2 * len(member)
    )
    assert [record.headers["warc-type"] for record in records] == ["resource"] * 2


@pytest.mark.parametrize(
    "condition, n_rows, is_pushed",
    [
        ("record_type IN ('response', 'revisit') AND content_length > 4", 8, True),
        ("NOT target_uri LIKE 'https:%'", 4, True),
        ("target_uri IS NULL OR http_status = 404", 8, False),
    ],
)
def test_filters_on_headers_are_pushed_down(
    spark, tmp_path, condition, n_rows, is_pushed
):
    for name, content in EXTERNAL_FILES.items():
        (tmp_path / name).write_bytes(content)
    filtered_df = read_warc(spark, str(tmp_path), where=condition)
    assert ("Filter (" not in final_plan(filtered_df)) == is_pushed
    assert len(filtered_df.collect()) == n_rows


def test_pushed_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(EXTERNAL_FILES["plain.warc"])
    pushdown_df = read_warc(
        spark, str(tmp_path), ["record_type"], "record_type != 'request'"
    )
    for records_df in (pushdown_df, spark.read.format("warc").load(str(tmp_path))):
        warcinfo_df = records_df.filter("record_type = 'warcinfo'")
        assert [
            warcinfo_df.count(),
            records_df.count(),
            records_df.union(warcinfo_df).count(),
        ] == [1, 3, 4]
