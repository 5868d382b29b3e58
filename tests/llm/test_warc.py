"""WARC round trip and recovery from deliberately damaged archives."""

from __future__ import annotations

import gzip
import random

from flightops.llm import warc

DATE = "2025-01-01T00:00:00Z"


def test_round_trip(spark, tmp_dir):
    rows = [(1, "http://a/ b\n", "same"), (9, None, "same"), (4, "u", None), (5, "u", "é\x00\r\n\r\nWARC/1.1\r\n"),
            (6, "u", "x" * 300_000), (7, "u", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_dir}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, tmp_dir).collect()}
    stored = {1: 9, 4: 7}
    assert got == {i: (len((h or "").encode()), warc.digest((h or "").encode()),
                       "revisit" if i in stored else "response", stored.get(i)) for i, _, h in rows}


def test_pages_without_an_id(spark, tmp_dir):
    pages = "page_id long, url string, html string"
    spark.createDataFrame([(None, "u", "same"), (3, "u", "same"), (None, "u", "other"), (None, None, None)],
                          pages).write.parquet(f"{tmp_dir}/pages.parquet")
    rows = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, tmp_dir).collect()]
    assert sorted(rows, key=str) == sorted([(None, 4, "revisit", 3), (3, 4, "response", None), (None, 5, "response", None),
                                            (None, 0, "response", None)], key=str)
    spark.createDataFrame([], pages).write.parquet(f"{tmp_dir}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{tmp_dir}/none").count() == 0


def test_salvage_recovers_all_other_records():
    # Made-up records; one in three is damaged on purpose.
    pick = random.Random(3)
    for packed in (True, False):
        blocks = [warc.record(i, f"http://x/{i}", pick.randbytes(pick.randrange(3000)), None, DATE) for i in range(90)]
        if packed:
            blocks = [gzip.compress(b) for b in blocks]
        broken = set(range(1, 90, 3))
        for i in broken:
            cut = bytearray(blocks[i])
            cut[len(cut) // 2] ^= 0x55
            blocks[i] = bytes(cut[:-9]) if i % 2 else bytes(cut)
        data = b"".join(blocks)
        rows = list(warc.salvage(data))
        found = {int(r["record_id"].split(":")[-1]) for r in rows if "problem" not in r}
        assert found >= set(range(90)) - broken and len(found) <= 62
        assert sum(r["length"] for r in rows) == len(data)
    assert list(warc.salvage(b"")) == []
    assert [r["length"] for r in warc.salvage(b"junk")] == [4]


def test_header_of_any_length():
    urls = ["http://x/" + "a" * n for n in (warc.CHUNK, 5 * warc.CHUNK, 3)]
    blocks = [warc.record(i, url, b"text", None, DATE) for i, url in enumerate(urls)]
    for data in (b"".join(blocks), b"".join(map(gzip.compress, blocks))):
        assert [r.get("target_uri") for r in warc.salvage(data)] == urls


def test_damage_inside_a_member_with_many_records():
    # Made-up records in an archive compressed as a whole; some are damaged on purpose.
    pick = random.Random(5)
    blocks = [warc.record(i, f"http://x/{i}", pick.randbytes(2000), None, DATE) for i in range(200)]
    revisit = warc.record(200, "http://x/200", b"", 0, DATE)
    whole = b"".join([*blocks, revisit])
    after = gzip.compress(warc.record(201, "u", b"after", None, DATE))
    numbers = lambda data: [int(r["record_id"].split(":")[-1]) for r in warc.salvage(data) if "problem" not in r]
    hurt = whole.replace(blocks[7], blocks[7][:-500] + b"?" + blocks[7][-499:])
    for level in (0, 6):
        assert numbers(gzip.compress(hurt, level) + after) == [i for i in range(202) if i != 7]
        packed = gzip.compress(whole, level)
        assert numbers(packed[:-8]) == list(range(201))
        for cut in (packed[:len(packed) // 2], packed[:len(packed) // 2] + after):
            found = numbers(cut)
            assert found[:99] == list(range(99)) and len(found) == len(set(found)) <= 102
            assert (201 in found) == (cut[-len(after):] == after)
    wrong_sum = bytearray(gzip.compress(whole))
    wrong_sum[-6] ^= 1
    assert numbers(bytes(wrong_sum) + after) == [*range(200), 201]
