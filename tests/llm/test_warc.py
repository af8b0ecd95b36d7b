import gzip
import hashlib

from wardbook.llm.warc import normalise, read_records, write_archives


def test_archives_read_back_by_offset(spark, tmp_path):
    long = "<p>é 日本</p>" * 200
    rows = [(1, "http://a.example/x y\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
            (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n" * 100), (2, None, long), (None, "u", long), (8, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")
    streams = write_archives(pages, f"file://{tmp_path}/streams")
    archives = normalise(streams, f"file://{tmp_path}/records")
    got = sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                   None if r.payload is None else bytes(r.payload)) for r in read_records(archives, 2).collect()), key=str)
    expected = []
    for page, _, html in rows:
        payload, revisit = (html or "").encode(), page == 1
        expected.append((f"urn:page:{'' if page is None else page}", "revisit" if revisit else "response",
                         "urn:page:2" if revisit else None, len(payload), hashlib.sha1(payload).hexdigest(),
                         None if revisit else payload))
    assert got == sorted(expected, key=str)

    for row in archives.where("records > 0").collect():  # each member can be inflated alone
        packed = (tmp_path / "records" / row["name"]).read_bytes()
        index = [line.split(" ") for line in (tmp_path / "records" / (row["name"] + ".idx")).read_text().splitlines()]
        assert len(index) == row.records and sum(int(n) for _, n, _ in index) == len(packed)
        for offset, length, name in index:
            assert name.encode() in gzip.decompress(packed[int(offset):int(offset) + int(length)])
    assert read_records(normalise(write_archives(pages.limit(0), f"{tmp_path}/a"), f"{tmp_path}/b")).count() == 0
