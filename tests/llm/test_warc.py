"""Pages written as web archives come back whole, in bulk and one by one."""

import base64
import glob
import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from tillrecon.llm.warc import fetch_records, parse_records, read_archives, write_archives

DDL = "page_id bigint, url string, html string, digest string, first bigint"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, null and empty ones, one larger than a frame, and header marks inside a payload."""
    texts = ["<p>é</p>", "same", None, "", "x" * 90_000, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", *["same"] * 40, *map(str, range(300))]
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\nX: y", t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "http://b.example", "same", "x", 0), (None, None, None, None, None)], DDL).repartition(3)


def test_archives_hold_every_page(spark, pages, tmp_path):
    index = write_archives(pages, str(tmp_path / "web"), frame_bytes=20_000, archive_bytes=1_000)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in read_archives(spark, index).collect()}
    want, first = set(), {}
    for r in sorted(pages.collect(), key=lambda r: (r.page_id is None, r.page_id)):
        html = r.html or ""
        before = first.setdefault(html, r.page_id) if r.page_id is not None else None
        again = before not in (None, r.page_id)
        size = len(html.encode())
        want.add((r.page_id, "revisit" if again else "response", before if again else None, size, digest(html), None if again else html.encode()))
    assert got == want
    assert index.count() == pages.count() and index.select("archive").distinct().count() > 3


def test_small_payloads_are_all_responses(spark, pages, tmp_path):
    index = write_archives(pages, str(tmp_path / "web"), least_bytes=5)
    assert read_archives(spark, index).where("record_type = 'revisit'").count() == 0


def test_single_records_are_found_through_the_index(pages, tmp_path):
    index = write_archives(pages, str(tmp_path / "web"), frame_bytes=2_000)
    wanted = index.select("page_id").where(F.col("page_id").isin(0, 4, 5, 30, 200))
    found = {r.page_id: (r.url, r.payload_bytes, r.refers_to) for r in fetch_records(index, wanted).collect()}
    assert found == {i: (f"http://a.example/{i}%0D%0AX: y", n, 1 if i == 30 else None) for i, n in [(0, 9), (4, 90_000), (5, 33), (30, 4), (200, 3)]}


def test_any_zstandard_reader_unpacks_an_archive(pages, tmp_path):
    write_archives(pages.coalesce(1), str(tmp_path / "web"), frame_bytes=2_000)
    (name,) = glob.glob(str(tmp_path / "web" / "*"))
    with open(name, "rb") as f:
        plain = io.BytesIO(zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()).getvalue()
    assert len(list(parse_records(plain))) == pages.count()
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(plain.replace(b"x" * 50, b"y" * 50)))


def test_no_pages_make_no_archives(spark, pages, tmp_path):
    assert read_archives(spark, write_archives(pages.limit(0), str(tmp_path / "web"))).count() == 0
