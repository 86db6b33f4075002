"""Archives: exact round trip, revisits, the dictionary frame and reading by the plain Zstandard library."""

import base64
import glob
import hashlib
import struct

import zstandard

from barsmith.llm import warc

# Pages made up for the test: equal, empty, missing and unusual ones.
PAGES = [(1, "http://a/1", "<p>same</p>"), (5, "http://a/5", "<p>same</p>"), (3, None, "<p>same</p>"), (None, "http://a/n", "<p>same</p>"),
         (7, "http://a/7\r\nX: y z", "é\r\n\r\nWARC/1.1\r\n"), (8, "u", None), (9, "u", ""), (10, "u", "x" * 300_000), (11, "u", "P*M\x18\0\0\0\0")]


def test_round_trip_and_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), str(tmp_path / "w"), date="2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(PAGES)
    refers = {1: 5, 3: 5, None: 5, 8: 9}
    for page, _, html in PAGES:
        row, payload = got[page], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", refers[page]) if page in refers else ("response", None))
        assert row.payload == (None if page in refers else payload)
    assert got[7].target_uri == "http://a/7%0D%0AX:%20y%20z"


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), revisit_min_bytes=12)
    assert {r.record_type for r in warc.read_archives(spark, str(tmp_path / "w")).collect()} == {"response"}


def test_files_are_plain_zstandard_with_a_useful_dictionary(spark, small, tmp_path):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"))
    content, = [open(p, "rb").read() for p in glob.glob(str(tmp_path / "w" / "part-*"))]
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and content[8:12] == b"\x37\xa4\x30\xec"
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
    text = reader.stream_reader(content, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == pages.count()
    first = content[8 + size + 8:]
    assert reader.decompressobj().decompress(first).count(b"WARC/1.1\r\n") == 1, "one frame holds one record"


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string, payload int"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
