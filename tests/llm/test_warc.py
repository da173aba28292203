import gzip
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from tests.llm import support
from tests.llm.support import index_by_id, generate_text, sha256, create_test_df
from tillroll.llm.warc import archived_pages, list_archives, read_warc, write_warc
from tillroll.llm.warc_records import format_record

DDL = "page_id bigint, html string, url string"


def make_warc_record(target_uri: str, payload: bytes, gzip_level: int | None) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": target_uri}, payload, gzip_level
    )


@pytest.mark.parametrize("gzip_level", [1, None])
def test_round_trips_edge_case_pages(spark, tmp_path, gzip_level):
    rng = Random(7)
    # Synthetic adversarial input: pages with embedded WARC records and a URL with an injected header.
    nested_records = make_warc_record("urn:inner", b"no page", None).decode() * 300
    urls = [
        None,
        "https://example.org/ä b",
        "https://example.org/\r\nContent-Length: 1\r\n\r\n",
    ]
    texts = [
        generate_text(rng, 100_000),
        nested_records,
        nested_records,
        *["é" * 50] * 30,
        *["x" * 99] * 3,
        "\r\n\r\n",
    ]
    rows, expected = support.build_rows_with_edge_cases(texts)
    pages_df = create_test_df(spark, [(*row, rng.choice(urls)) for row in rows], DDL)
    archives_df = write_warc(
        pages_df, str(tmp_path), gzip_level=gzip_level, file_payload_bytes=40_000
    )
    actual = index_by_id(
        archived_pages(read_warc(archives_df, split_bytes=20_000)).drop("url")
    )

    assert actual.keys() == expected.keys()
    for page_id, html in expected.items():
        size = len(html.encode())
        first_id = min(k for k in expected if expected[k] == html)
        dedup_fields = (
            ("revisit", first_id)
            if size >= 100 and first_id != page_id
            else ("response", None)
        )
        assert tuple(actual[page_id].values()) == (
            page_id,
            size,
            sha256(html),
            *dedup_fields,
        )
    for path, length in archives_df.collect():
        content = Path(path).read_bytes()
        assert len(content) == length
        assert (gzip.decompress(content) if gzip_level else content).startswith(
            b"WARC/1.1\r\n"
        )


@pytest.mark.parametrize(
    "gzip_level, split_bytes", [(None, 301), (0, 301), (0, 1 << 20)]
)
def test_ignores_records_nested_in_payloads(spark, tmp_path, gzip_level, split_bytes):
    # Gzip level 0 stores payloads uncompressed, so nested gzip members appear verbatim in the file.
    inner_record = make_warc_record("urn:inner", b"WARC/1.1\r\n", gzip_level)
    payloads = [inner_record * (i % 7) for i in range(20)]
    records = [
        make_warc_record(f"urn:{i}", payload, gzip_level)
        for i, payload in enumerate(payloads)
    ]
    (tmp_path / "a crawl.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").write_bytes(b"")
    actual = (
        read_warc(list_archives(spark, str(tmp_path)), split_bytes)
        .toArrow()
        .sort_by("offset")
    )
    assert actual["payload"].to_pylist() == payloads
    assert actual["offset"].to_pylist() == [
        sum(map(len, records[:n])) for n in range(20)
    ]


@pytest.mark.parametrize("split_bytes", [200, 1 << 20])
@pytest.mark.parametrize("before", [0, 3, 7])
def test_corrupt_record_boundary_raises(spark, tmp_path, split_bytes, before):
    valid_record = make_warc_record("urn:whole", b"content", None)
    # Simulate corruption by dropping the first bytes of one record.
    (tmp_path / "broken.warc").write_bytes(
        valid_record * before + valid_record[3:] + valid_record * (7 - before)
    )
    with pytest.raises(
        PythonException, match=f"No record starts at byte {before * len(valid_record)}"
    ):
        read_warc(list_archives(spark, str(tmp_path)), split_bytes).collect()


def test_round_trips_empty_input(spark, tmp_path):
    assert (
        archived_pages(
            read_warc(write_warc(create_test_df(spark, [], DDL), str(tmp_path)))
        ).count()
        == 0
    )
