import base64
import gzip
import hashlib
import uuid

from carepulse.llm.warc import normalise_archives, read_records, write_archives
from carepulse.session import checkpoint_root

# Made up for the tests: payloads that look like record boundaries, and equal ones.
PAGES = [
    (1, "http://a/1", "<p>WARC/1.1\r\n\r\n</p>\r\n\r\n"),
    (2, "http://a/2", "same"),
    (3, "http://a/3 x\ny", "same"),
    (4, None, "same"),
    (5, "http://a/5", None),
    (6, "http://a/6", ""),
    (7, "http://ä/7", "größer 🙂" * 50_000),
    (7, "http://ä/7", "größer 🙂" * 50_000),
]


def archived(spark, rows):
    out = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{out}/streams")
    return normalise_archives(spark, f"{out}/streams", out)


def test_round_trip_and_revisits(spark):
    found = sorted(read_records(archived(spark, PAGES)).collect(), key=lambda r: r.record_id)
    assert len(found) == len(PAGES)
    for (page, _, html), record in zip(PAGES, found):
        data = (html or "").encode()
        assert record.record_id == f"<urn:page:{page}>" and record.payload_bytes == len(data)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = {2: 4, 3: 4, 5: 6}.get(page)
        assert record.refers_to == (first and f"<urn:page:{first}>")
        assert record.payload == (b"" if first else data)


def test_each_record_is_a_gzip_member_of_its_own(spark):
    for row in archived(spark, PAGES).collect():
        with open(row.file.removeprefix("file:"), "rb") as archive:
            archive.seek(row.offset)
            record = gzip.decompress(archive.read(row.length))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and row.record_id.encode() in record


def test_no_pages(spark):
    assert read_records(archived(spark, [])).count() == 0
