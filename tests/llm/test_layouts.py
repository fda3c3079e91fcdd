"""Shards, packed sequences and archives: exact round trips on rows made up for the tests."""

import gzip
import io
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import archives, packing, sharding


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_feistel_is_a_permutation(total):
    places = sharding.feistel(np.arange(total), total, 3)
    assert sorted(places) == list(range(total))
    assert total < 1000 or (places != sharding.feistel(np.arange(total), total, 4)).mean() > 0.9


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(k // 2, None if k % 5 else "t", "clash") for k in range(203)]
    df = spark.createDataFrame(rows, "id long, text string, shard string")
    found = sharding.shuffle_into_shards(df, "id", 7, seed=1).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert sorted(map(len, slots.values())) == [29] * 7 and all(v == list(range(29)) for v in slots.values())
    again = sharding.shuffle_into_shards(df.repartition(9), "id", 7, seed=1).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert sharding.shuffle_into_shards(df.limit(0), "id", 7).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "word", "a b " * 3_000, "É　ü  \r\n🙂 <|endoftext|> x", *(f"text {k} " * (k % 70) for k in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = packing.pack_documents(docs, with_ids=True).collect()
    pieces = {(r.doc_id, r.piece): r for r in found}
    for k, text in enumerate(texts):
        ids, at, piece = [*own.encode(text or "", add_special_tokens=False).ids, 2], 0, 0
        while at < len(ids):
            row = pieces.pop((k, piece))
            assert (row.start, row.ids) == (at, ids[at : at + row.length]) and (len(ids) > 1024 or row.length == len(ids))
            assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
            at, piece = at + row.length, piece + 1
    assert not pieces
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for (a, start, length), (b, after, _) in zip(places, places[1:]):
        assert after == (start + length if a == b else 0) and start + length <= 1024
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pieces", [1, 40, 5000])
def test_configurations_hold_every_piece(pieces):
    counts = Counter(np.random.default_rng(pieces).geometric(0.004, pieces).clip(1, 1024).tolist())
    found, held = packing.configurations(counts, 1024), Counter()
    for times, mix in found:
        assert sum(mix) <= 1024 and times > 0
        held.update({length: n * times for length, n in Counter(mix).items()})
    assert held == counts
    least = -(-sum(length * n for length, n in counts.items()) // 1024)
    assert sum(times for times, _ in found) <= least * 1.02 + 1


@pytest.mark.parametrize(("counts", "fewest"), [
    ({516: 6, 264: 6, 260: 6, 247: 12}, 9), ({516: 6000, 264: 6000, 260: 6000, 247: 12000}, 9000),
    ({600: 50, 300: 10}, 50), ({341: 300, 342: 300}, 225), ({1024: 5, 1: 1}, 6), ({400: 7}, 4), ({}, 0),
    ({700: 100, 324: 100, 500: 90, 250: 180}, 190),
    # Filled one after the other they take 1211, which is within 2 % of what all tokens need.
    ({315: 21, 312: 100, 210: 332, 335: 79, 256: 4242}, 1197),
    # A hundred more lengths, each too long to share a sequence.
    ({516: 600, 264: 600, 260: 600, 247: 1200} | dict.fromkeys(range(800, 900), 1), 1000),
])
def test_few_lengths_take_the_fewest_sequences(counts, fewest):
    found, held = packing.configurations(counts, 1024), Counter()
    for times, mix in found:
        assert sum(mix) <= 1024 and times > 0
        held.update({length: n * times for length, n in Counter(mix).items()})
    assert held == counts and sum(times for times, _ in found) <= fewest * 1.01


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://x/a b", "same"), (2, None, "same"), (3, "http://y", None), (4, "", ""), (5, "http://z", "é" * 90_000), (6, "u", "WARC/1.1\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = archives.write_archives(df, str(tmp_path / "a"), file_bytes=1000)
    rows = {int(r.record_id.rpartition(":")[2]): r for r in archives.read_archives(written).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {1: "response", 2: "revisit", 3: "response", 4: "revisit", 5: "response", 6: "response"}
    for page, _, html in pages:
        raw = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(raw), archives.sha1(raw))
        assert rows[page].record_type == "revisit" or rows[page].payload == raw
    assert (rows[2].refers_to, rows[4].refers_to) == ("urn:page:1", "urn:page:3")
    assert archives.write_archives(df.limit(0), str(tmp_path / "b")).count() == 0


def test_pages_with_very_long_urls_are_read_back(spark, tmp_path, monkeypatch):
    pages = [(1, "http://x/" + "é" * 400_000, "long"), (2, "http://y", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert {r.page_id for r in archives.archived_pages(spark, str(tmp_path)).collect()} == {1, 2}
    # A file with bytes that are no record, made up for the test.
    (tmp_path / "junk").write_bytes(b"junk")
    junk = spark.createDataFrame([(str(tmp_path / "junk"), 1)], "path string, records long")
    monkeypatch.setattr(archives, "write_archives", lambda *_: junk)
    with pytest.raises(Exception, match="unreadable bytes"):
        archives.archived_pages(spark, str(tmp_path)).collect()


def test_damaged_archives_lose_only_the_damaged_bytes():
    """The corruption is deliberate."""
    records = [archives.record(f"r{k}", "http://x", b"page %d " % k * 40, None, "2020-01-01T00:00:00Z") for k in range(5)]
    members = [gzip.compress(r) for r in records]

    def read(parts):
        raw = b"".join(parts)
        found = list(archives.salvage(io.BytesIO(raw), len(raw)))
        assert sum(size for _, size, *_ in found) == len(raw)
        return [fields["warc-record-id"][2:-1] if fields else problem is not None for _, _, fields, _, problem in found]

    flipped = bytearray(members[2])
    flipped[70] ^= 255
    for whole, broken in ((members, flipped), (records, records[2][:-60])):
        assert read(whole) == list("01234")
        assert read([*whole[:2], bytes(broken), *whole[3:]]) == ["0", "1", True, "3", "4"]
        assert read([b"junk", *whole[:2], whole[2][:40]]) == [True, "0", "1", True]
    assert read([]) == [] and read([b"\x1f\x8b\x08" * 9]) == [True]
