import base64
import hashlib

from tripkit.llm import jobs
from tripkit.llm.warc import page_records, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, record string, sha1 int"
PAGES = [
    (3, "http://a.example/x y", "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n0\r\n\r\n"),
    (1, None, "<p>same</p>"),
    (7, "http://b.example", "<p>same</p>"),
    (8, "http://b.example\r\nWARC-Type: x", None),
    (5, "", ""),
    (9, "u", "WARC/1.1\r\n" * 30_000 + "é" * 70_000),
    (None, "v", "<p>same</p>"),
]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "r", 1) for r in rows], SCHEMA)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back_whole(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(frame(spark, PAGES), path, segment_bytes=50_000)
    found = sorted((tuple(r) for r in page_records(spark, path).collect()), key=str)
    first = {"<p>same</p>": 1, "": 5, None: 5}
    expected = []
    for page, _, html in PAGES:
        response = first.get(html, page)
        again = response != page
        expected.append((page, len((html or "").encode()), digest(html), "revisit" if again else "response", response if again else None, True))
    assert found == sorted(expected, key=str)
    payloads = {bytes(r["payload"]) for r in read_archives(spark, path).where("payload is not null").collect()}
    assert payloads == {(html or "").encode() for _, _, html in PAGES}


def test_repeated_rows_and_small_payloads(spark, tmp_path):
    long = "x" * 500
    rows = [(1, "u", long), (1, "u", long), (2, "u", "ab"), (3, "u", "ab")]
    write_archives(frame(spark, rows), str(tmp_path / "a"), least_bytes=100, segment_bytes=200)
    found = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["complete"]) for r in page_records(spark, str(tmp_path / "a")).collect())
    assert found == [(1, 500, "response", True)] * 2 + [(2, 2, "response", True), (3, 2, "response", True)]


def test_a_lost_segment_is_reported(spark, tmp_path):
    write_archives(frame(spark, [(1, "u", "x" * 500)]).coalesce(1), str(tmp_path / "a"), segment_bytes=200)
    (file,) = (tmp_path / "a").glob("part-*")
    records = file.read_bytes().split(b"WARC/1.1\r\n")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "broken.warc").write_bytes(b"WARC/1.1\r\n".join(records[:2] + records[3:]))
    assert [r["complete"] for r in read_archives(spark, str(tmp_path / "b")).collect()] == [False]


def test_no_pages(spark, tmp_path):
    write_archives(frame(spark, []), str(tmp_path / "a"))
    assert page_records(spark, str(tmp_path / "a")).collect() == []


def test_common_pages_are_stored_in_segments(spark, tmp_path):
    html = "<p>" + "page text " * 800 + "</p>"
    spark.createDataFrame([(1, "http://a.example/", html)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, str(tmp_path), f"{tmp_path}/archives").count() == 1
    stored = b"".join(f.read_bytes() for f in (tmp_path / "archives").rglob("*") if f.is_file())
    assert stored.count(b"WARC-Type: continuation") >= 3


def test_scattered_segments_are_grouped(spark, tmp_path):
    """Segments of one record in other files, and out of order, still make a whole page."""
    pages = [(i, "u", f"{i} " * 300) for i in range(6)]
    write_archives(frame(spark, [*pages, pages[0]]).coalesce(1), str(tmp_path / "a"), segment_bytes=200)
    (file,) = (tmp_path / "a").glob("part-*")
    records = file.read_bytes().split(b"WARC/1.1\r\n")[1:]
    (tmp_path / "b").mkdir()
    for part in range(3):
        (tmp_path / "b" / f"{part}.warc").write_bytes(b"".join(b"WARC/1.1\r\n" + r for r in records[::-1][part::3]))
    for folder in "ab":
        found = read_archives(spark, str(tmp_path / folder)).collect()
        assert sorted(bytes(r["payload"]).decode() for r in found) == sorted(p[2] for p in [*pages, pages[0]])
        assert all(r["complete"] for r in found)
