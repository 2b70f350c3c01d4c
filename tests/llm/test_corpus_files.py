"""Packing, archives, fingerprints, shards and the whole pipeline: exact round trips. The texts are made up for the tests."""

import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import fingerprints, packing, sharding, warc

TEXTS = ["Hello, world. It's 12 o'clock", None, "", "Ünï ß \x01 tab\tand  spaces\n\nlines", "word " * 5000, "same", "same", "<|endoftext|> x"]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(5)
    more = [" ".join(r.choice("the of and to reed thing".split()) + str(r.randint(0, 99)) for _ in range(r.randint(1, 900))) for _ in range(150)]
    return spark.createDataFrame([*enumerate([*TEXTS, *more]), (None, "no id")], "doc_id long, text string").repartition(3)


def test_packed_pieces_hold_each_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    got, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, ids=True).collect():
        got[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(want[r.doc_id])
    assert {k: [i for _, ids in sorted(v) for i in ids] for k, v in got.items()} == want
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= sum(map(len, want.values())) / 2048 + 3  # one padded sequence a task


def test_packing_balances_cost():
    pieces = packing.pack(np.array([1000] * 10 + [50] * 100))
    sizes = defaultdict(list)
    for _, _, length, sequence, _ in pieces:
        sizes[sequence].append(length)
    assert sum(map(sum, sizes.values())) == 15_000 and max(map(sum, sizes.values())) <= 2048
    assert packing.pack(np.array([], int)) == []


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 300_000), (None, "u", "<p>é</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(warc.to_records(frame), str(tmp_path / "w"))
    rows = warc.read_archives(manifest, str(tmp_path / "w")).collect()
    payload = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.chunk):
        payload[r.record_id] += bytes(r.data)
        if r.record_type == "response":
            assert r.digest == base64.b32encode(hashlib.sha1(payload[r.record_id]).digest()).decode()
    assert payload["2"] == "<p>é</p>".encode() and payload["5"] == b"x" * 300_000 and max(len(r.data) for r in rows) <= warc.CHUNK_BYTES
    assert {(r.record_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {("1", "2"), (None, "2"), ("3", "4")}
    unmerged = warc.to_records(frame, min_revisit_bytes=100)
    assert unmerged.filter("refers_to is not null").count() == 0


def test_fingerprints_of_each_row_and_the_next(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    order = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(rows) == len(order)
    for (key, text), (_, donor) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + donor[:half]
        r = rows[key]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprints.fingerprint(text) and r.edited_fingerprint == fingerprints.fingerprint(edited)
        assert r.near_next == fingerprints.likeness(r.fingerprint, fingerprints.fingerprint(donor))
        assert 0 <= r.near_edited <= 1
    assert fingerprints.likeness(fingerprints.fingerprint("abc" * 50), fingerprints.fingerprint("abc" * 50)) == 1


def test_one_document_is_followed_by_itself(docs):
    row = fingerprints.compare_with_next(docs.filter("doc_id = 5")).first()
    assert (row.near_next, row.n_chars) == (1.0, 4)
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_links_together(spark, tmp_path):
    texts = [f"text {i // 3 if i < 600 else i}" for i in range(1210)] + [None, ""] + ["hot"] * 600
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shards, groups = defaultdict(list), defaultdict(set)
    for r in sharding.shard_documents(spark, str(tmp_path), 8).collect():
        shards[r.shard].append(r.slot)
        groups[texts[r.doc_id] or ""].add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert sum(len(groups[f"text {i}"]) == 1 for i in range(200)) > 190  # a random deal keeps about three


def test_pipeline_keeps_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.schema.names == docs.schema.names
        assert docs.count() * 0.5 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), small).count() == 0
    assert corpus_pipeline.run(spark, small).select("doc_id").distinct().count() > 100


def test_cached_ids_equal_the_plain_tokenizer():
    # Made-up strings of everything that could be cut or lowered in another way.
    tokenizer = packing.CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), cached_words=50)
    assert tokenizer.by_word and tokenizer.by_piece
    draw, letters = random.Random(1), "aZéÉ'sLtd.,\" \n1²½“…\u0301J\u030c<|>\x01\xa0\x85漢Σß\x1c-"
    texts = ["".join(draw.choice(letters) for _ in range(60)) for _ in range(500)]
    texts += ["x<|endoftext|>y <|ENDOFTEXT|>", "we'll've 'TIS L'ÉTÉ, İstanbul", "", " \n\t"]
    for text in texts:
        assert tokenizer.encode(text).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    other = packing.CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert not other.by_word and all(other.encode(t).tolist() == other.tokenizer.encode(t, add_special_tokens=False).ids for t in texts)


def test_each_document_goes_to_the_cheapest_sequence_with_room():
    draw = random.Random(2)
    lengths = np.array([draw.randrange(1, 100) for _ in range(300)])
    room, cost, last = {}, {}, 100
    pieces = packing.pack(lengths, capacity=100)
    sequences = range(max(p[3] for p in pieces) + 1)
    for doc, start, length, sequence, _ in pieces:
        if start == 0 and length == lengths[doc]:  # placed whole
            fits = [s for s in sequences if room.get(s, 100) >= length]
            assert length <= last and sequence == min(fits, key=lambda s: (cost.get(s, 0), s))
            last = length
        room[sequence] = room.get(sequence, 100) - length
        cost[sequence] = cost.get(sequence, 0) + packing.LINEAR_COST * length + packing.QUADRATIC_COST * length ** 2
    assert len(sequences) == -(-lengths.sum() // 100)
