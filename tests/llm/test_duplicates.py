"""Near duplicates, repeated lines, benchmark overlaps and links, against brute force on small tables made up for the tests."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import decontamination, lines, near_duplicates
from larder.llm.components import components_of_buckets, connected_components


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randint(0, 5000)}" for _ in range(n)]


def edited(text: list[str], places: list[int]) -> str:
    return " ".join("changed" if i in places else w for i, w in enumerate(text))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_buckets_of_several_groups_lose_no_link(spark):
    members = [(bucket, node) for bucket in range(3) for node in range(40)]
    found = components_of_buckets(spark.createDataFrame(members, "bucket long, node long"), lambda pairs: pairs.filter("a % 10 = b % 10"))
    assert {r.node: r.component for r in found.collect()} == {i: i % 10 for i in range(40)}


def test_near_duplicate_classes_match_brute_force(spark):
    bases = [words(i, 300) for i in range(30)]
    docs = [(i * 10, " ".join(b)) for i, b in enumerate(bases)]
    docs += [(i * 10 + 1, edited(b, [50])) for i, b in enumerate(bases[:15])]  # similarity 0.97
    docs += [(i * 10 + 2, edited(b, list(range(0, 300, 10)))) for i, b in enumerate(bases[:15])]  # below 0.5
    docs += [(900 + i, docs[0][1]) for i in range(20)] + [(950, None), (951, ""), (952, "Hi"), (953, "hi")]
    texts = {i: t or "" for i, t in docs}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and (texts[i] == texts[j] or near_duplicates.jaccard(texts[i], texts[j]) >= 0.8):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, band string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(frame).collect()}
    assert found == {i: root(i) for i in texts}
    kept = near_duplicates.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(i) for i in texts})


def test_many_edited_copies_of_one_text_are_one_class(spark):
    r, text = random.Random(4), words(77, 300)
    copies = [" ".join(text)] + [edited(text, r.sample(range(300), 6)) for _ in range(400)]  # 0.82 like the first, 0.68 like each other
    assert min(near_duplicates.jaccard(copies[0], c) for c in copies) >= 0.8 > max(near_duplicates.jaccard(copies[1], c) for c in copies[2:])
    frame = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {x.class_id for x in near_duplicates.duplicate_classes(frame).collect()} == {0}


def test_texts_far_from_the_centre_of_a_large_group_are_linked_without_comparing_all_pairs(spark, monkeypatch):
    """Pairs of equal texts but for one word, each pair too unlike the text that all were made from."""
    r, text, seen = random.Random(11), words(78, 300), []
    made = [" ".join(text)]
    for _ in range(80):
        places = range(r.randint(5, 30), 290, 35)
        copy = [f"new{r.randint(0, 10**9)}" if i in places else w for i, w in enumerate(text)]
        made += [" ".join(copy), edited(copy, [299])]
    assert max(near_duplicates.jaccard(made[0], x) for x in made[1:]) < 0.8 <= near_duplicates.jaccard(made[1], made[2])

    def counted(members, links, *others):
        def counting(pairs):
            seen.append(pairs.count())
            return links(pairs)

        return components_of_buckets(members, counting, *others)

    monkeypatch.setattr(near_duplicates, "components_of_buckets", counted)
    found = near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {x.doc_id: x.class_id for x in found} == {i: i - (i > 0 and i % 2 == 0) for i in range(161)}
    assert sum(seen) < 161 * 5


def test_repeated_rows_leave_one(spark):
    frame = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "other words")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(frame).collect()) == [(1, "a b c"), (2, "other words")]
    assert near_duplicates.keep_one_of_each(frame.limit(0)).count() == 0


def test_different_texts_stay_despite_null_or_equal_keys(spark):
    rows = [(None, "one text"), (None, "another text"), (None, "another text"), (7, "third text"), (7, "fourth text")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == ["another text", "fourth text", "one text", "third text"]


def test_lines_equal_or_edited_keep_their_first_occurrence(spark):
    long = words(1, 200)
    docs = [
        (1, "\n".join(["Alpha beta, gamma delta!", "own line of document one", " ".join(long)])),
        (2, "\n".join(["alpha beta gamma delta", "short one", edited(long, [7])])),
        (3, "short one\nyet another line of its own"), (4, "ALPHA BETA GAMMA DELTA"), (5, None), (6, ""), (None, "null has a line too"),
    ]
    frame = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in docs], "doc_id long, text string, n_chars long, line_no string")
    out = {r.doc_id: r for r in lines.drop_repeated_lines(frame).collect()}
    assert 4 not in out and out[1].text == docs[0][1] and out[2].text == "short one"
    assert out[2].n_chars == len("short one") and out[5].text is None and out[6].text == ""
    assert lines.drop_repeated_lines(frame).columns == frame.columns
    assert lines.drop_repeated_lines(frame.limit(0)).count() == 0


def test_similar_lines_are_found(spark):
    """At least nine of ten lines that repeat another one with as many edits as the similarity allows."""
    r, texts = random.Random(5), []
    for n in (20, 25, 40, 60, 100, 300):
        for _ in range(40):
            line = [f"w{int(5000 * r.random() ** 3)}" for _ in range(n)]
            other = list(line)
            for place in r.sample(range(n), round(n * (1 - lines.SIMILARITY) - 0.5 + 1e-9) or 1):
                other[place] = f"new{r.randint(0, 10**9)}"
            texts += [line, other]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {x.doc_id for x in lines.repeated_lines(frame).collect()}
    near = {(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if len(texts[i]) == len(texts[j])
            and sum(a == b for a, b in zip(texts[i], texts[j])) >= 0.95 * len(texts[i])}
    assert near == {(i, i + 1) for i in range(0, len(texts), 2)}
    assert found <= {j for _, j in near} and len(found) >= 0.9 * len(near)


def test_a_word_more_in_the_shortest_lines_is_found(spark):
    """Lines of 19 words and the same with one word more are just similar enough."""
    texts = [" ".join(t) for i in range(60) for line in [words(2000 + i, 19)] for t in (line, [*line[:9], f"more{i}", *line[9:]])]
    assert lines.edit_similarity(texts[0].split(), texts[1].split()) == pytest.approx(lines.SIMILARITY)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id for x in lines.repeated_lines(frame).collect()}
    assert found <= {*range(1, 120, 2)} and len(found) >= 54


def test_many_edited_copies_of_a_line_leave_one(spark):
    r, line = random.Random(6), words(9, 60)
    copies = [[*line] for _ in range(600)]
    for copy in copies[1:]:  # like the first one, but not like each other
        for place in r.sample(range(60), 3):
            copy[place] = f"new{r.randint(0, 10**9)}"
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(copies)], "doc_id long, text string")
    assert len({x.doc_id for x in lines.repeated_lines(frame).collect()} - {0}) >= 0.9 * 599


def test_lines_far_from_the_centre_of_a_large_group_keep_their_links(spark, monkeypatch):
    """Pairs of equal lines but for one word, each pair too unlike the line that all were made from."""
    monkeypatch.setattr(lines, "TILE", 16)  # so that lines of one bucket meet in several tasks
    r, line = random.Random(7), words(10, 60)
    made = [line]
    for _ in range(60):
        copy = [*line]
        for place in r.sample(range(59), 5):
            copy[place] = f"new{r.randint(0, 10**9)}"
        made += [copy, [*copy[:59], f"new{r.randint(0, 10**9)}"]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string")
    found = lines.repeated_lines(frame).collect()
    assert sorted(x.doc_id for x in found) == list(range(2, 121, 2))
    assert len({x.line_group for x in found}) == 60
    assert sorted(x.doc_id for x in lines.drop_repeated_lines(frame).collect()) == [0, *range(1, 121, 2)]


def test_slices_of_a_bucket_lose_no_row():
    bucket, node = np.repeat(np.arange(3, dtype=np.int32), [5, 3 * lines.SLICE, 7]), np.arange(12 + 3 * lines.SLICE)
    batches = [pa.RecordBatch.from_arrays([pa.array(bucket[i:i + 100]), pa.array(node[i:i + 100]), pa.array(node[i:i + 100] * 0)],
                                          names=["bucket", "node", "sketch"]) for i in range(0, len(node), 100)]
    out = pa.Table.from_batches(lines._candidates(iter(batches))).to_pylist()
    assert {x["a"] for x in out if x["bucket"] == 1} == {*range(5, 5 + 3 * lines.SLICE)}
    assert {(x["a"], x["b"]) for x in out if x["b"] is not None and x["b"] < 5} == {(i, j) for j in range(5) for i in range(j)}


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    long = "今天天气很好我们一起去公园散步然后回家吃饭"
    texts = ["All rights reserved", long, "all rights reserved.", long + "。", long.replace("公园", "公圆"), long.replace("公园", "学校")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in lines.repeated_lines(frame).collect()) == [2, 3, 4]
    assert near_duplicates.jaccard(long, long + "吧") > 0.8


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_similarity_matches_the_plain_table():
    r = random.Random(3)
    for _ in range(300):
        a, b = ([r.choice("abcd") for _ in range(r.randint(0, 12))] for _ in range(2))
        want = 1 - plain_distance(a, b) / max(len(a), len(b)) if a or b else 1.0
        assert lines.edit_similarity(a, b) == pytest.approx(want)


def test_words_that_both_lines_begin_or_end_with_are_not_compared_again():
    class Word(str):
        looked_up = 0

        def __hash__(self):
            Word.looked_up += 1
            return super().__hash__()

    a, b = ([Word(w) for w in edited(words(5, 1000), places).split()] for places in ([], [400, 402]))
    assert lines.edit_similarity(a, b) == pytest.approx(0.998)
    assert Word.looked_up < 20


def test_bucket_and_line_share_one_number():
    r = np.random.default_rng(2)
    sketch = r.integers(-1 << 63, 1 << 63, 500)
    node, bucket = lines.with_sketch(r.integers(-1 << 63, 1 << 63, 500), sketch), r.integers(0, lines.BLOCKS << lines.BLOCK_BITS, 500)
    place = bucket << 64 - lines.SHARED | (node.view(np.uint64) >> np.uint64(lines.SHARED)).view(np.int64)
    order = np.argsort(place)
    out = lines._unpacked(pa.record_batch([pa.array(place[order]), pa.array(sketch[order])], names=["place", "sketch"]))
    assert out.column(1).to_pylist() == node[order].tolist() and out.column(2).to_pylist() == sketch[order].tolist()
    found = out.column(0).to_numpy()
    assert (np.diff(found) >= 0).all() and (found % (1 << lines.SHARED) == bucket[order]).all()


def test_line_hashes_take_little_memory():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 100_000).astype(np.uint64)
    tracemalloc.start()
    bits = lines.simhash(hashes, np.arange(0, 100_001, 50))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bits.shape == (2000, lines.HASH_BITS) and peak < 200 * len(hashes)


def test_benchmark_items_are_found_despite_replaced_words(spark):
    items = [(i, " ".join(words(100 + i, 20 + i))) for i in range(20)] + [(90, None), (91, "")]
    docs = [(i, " ".join([*words(i, 30 + i), edited(words(100 + i, 20 + i), [9]), *words(50 + i, 25)])) for i in range(20)]
    docs += [(i, " ".join(words(500 + i, 300))) for i in range(20, 40)] + [(60, None), (61, ""), (None, items[3][1]), (62, items[4][1].upper())]
    docs, items = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, items).collect()}
    assert found == {*((i, i) for i in range(20)), (None, 3), (62, 4)}
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [*range(20, 40), 60, 61]
    assert decontamination.find_overlaps(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_at_every_position(spark):
    sizes = (4, 8, 11, 12, 13, 14)
    items = [(n, " ".join(words(700 + n, n))) for n in sizes]
    docs = [(10 * n + before, " ".join([*words(800 + n, before), text, *words(900 + n, 20)])) for n, text in items for before in range(4)]
    docs, items = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, items).collect()}
    assert found == {(10 * n + before, n) for n in sizes for before in range(4)}


def test_edited_items_and_parts_of_items_are_found(spark):
    """Nine of ten items with a fifth of their words replaced, and every document that is a piece of an item."""
    r, items, docs = random.Random(8), [], []
    for n in (15, 17, 20, 30, 59):
        for i in range(40):
            text = words(10_000 + 100 * n + i, n)
            items.append((100 * n + i, " ".join(text)))
            docs.append((100 * n + i, " ".join([*words(r.random(), 12), edited(text, r.sample(range(n), n // 5)), *words(r.random(), 12)])))
    docs += [(-key, " ".join(text.split()[3:13])) for key, text in items[:40]]  # ten words of fifteen
    frame, benchmark = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id")))
    found = {(x.doc_id, x.item_id) for x in decontamination.find_overlaps(frame, benchmark).collect()}
    assert found <= {(sign * key, key) for key, _ in items for sign in (1, -1)}
    for n in (15, 17, 20, 30, 59):
        assert sum(a == b and a // 100 == n for a, b in found) >= 36 - 2 * (n == 15)
    assert sum(a < 0 for a, _ in found) == 40


@pytest.mark.parametrize("stage", [near_duplicates.keep_one_of_each, lines.drop_repeated_lines,
                                   lambda docs: decontamination.drop_contaminated(docs, docs.select(docs.doc_id.alias("item_id"), "text").filter("item_id = 3"))],
                         ids=["near duplicates", "repeated lines", "decontamination"])
def test_stages_return_all_columns_unchanged(spark, stage):
    taken = ["_text_id", "text_id", "_row_id", "row_id", "_cut", "cut", "row", "own", "key", "component", "first", "line_no", "a.b"]
    rows = [(i, " ".join(words(i, 30)), *[f"{name} {i}" for name in taken]) for i in range(5)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", *taken])
    out = stage(frame)
    assert out.columns == frame.columns
    assert {*map(tuple, out.collect())} in ({*rows}, {*rows} - {rows[3]})
