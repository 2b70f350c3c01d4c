"""Fuzzy line deduplication: SimHash, a join on blocks of its bits, edit similarity and connected groups.

A line is compared by its lower-case words, without punctuation. Lines with the
same words are equal. The SimHash of a line has 256 bits; each is the majority vote
of its distinct words, so an edited line keeps most of them. Lines meet where all bits
of one of several fixed blocks agree, and stay a pair if their hashes differ in few bits.
Candidates are verified by the edit similarity of their words. Of each connected
group of lines, over the whole table, only the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.components import connected_components
from larder.llm.hashing import blocks, comparable, mix, word_hashes
from larder.sources.tables import bounded_broadcast, ensure_checkpoint_dir, load, output_dir

SIMILARITY = 0.95  # a SimHash finds nine of ten such pairs; of less similar ones it would miss most
LEAST_WORDS = 1
LEAST_FUZZY_WORDS = 19  # with one word more they are just that similar; shorter lines are less so

HASH_BITS, BLOCKS, BLOCK_BITS = 256, 24, 20
MOST_CHANGED = 14  # bits of the first 64 that may differ between similar lines
_BLOCKS = np.stack([np.random.default_rng(seed).permutation(HASH_BITS)[:BLOCK_BITS] for seed in range(BLOCKS)])
_LANES = np.array([sum((byte >> bit & 1) << 8 * bit for bit in range(8)) for byte in range(256)], np.uint64)  # a byte's bits, one to a byte
SHARED = 25  # bits of a long line's id that repeat its sketch; a bucket's number has as many
SLICE = 256  # rows of a bucket that are compared at once
FEW_PAIRS = 4  # for each row of a slice; all of so few are compared by their words
TILE = 2048  # about the most lines of one bucket that a task compares with as many others


def _chosen(words: np.ndarray, offsets: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some of the lines, and the offsets of these lines."""
    sizes = np.diff(offsets)[lines]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return words[np.repeat(offsets[:-1][lines] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def line_ids(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each line's words in their order; no line is empty."""
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    ordered = mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(ordered, offsets[:-1])).view(np.int64) if len(words) else np.zeros(0, np.int64)


def distinct_words(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word of a line once. Otherwise a few frequent words decide the votes, and all lines of a language look alike."""
    line = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    both = np.sort(line << np.uint64(40) | words >> np.uint64(24))
    both = both[np.concatenate(([True], both[1:] != both[:-1]))[:len(both)]]
    return mix(both & np.uint64((1 << 40) - 1)), np.searchsorted(both >> np.uint64(40), np.arange(len(offsets), dtype=np.uint64))


def simhash(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The majority of each of ``HASH_BITS`` bits among the hashes of each line's words, as a matrix of 0 and 1."""
    sizes = np.diff(offsets)
    if not len(sizes):
        return np.zeros((0, HASH_BITS), np.uint8)
    # Eight counters of one byte share a number, so a line is summed in parts of at most 255 words.
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(offsets[:-1], parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    bits = np.empty((len(sizes), HASH_BITS), np.uint8)
    for i in range(HASH_BITS // 64):  # one after another, as the votes take eight times the memory of the hashes
        lanes = _LANES[mix(words + np.uint64(i)).view(np.uint8).reshape(-1, 8)]
        counts = np.add.reduceat(lanes, starts, axis=0).view(np.uint8)
        bits[:, 64 * i:64 * i + 64] = 2 * np.add.reduceat(counts, first, axis=0, dtype=np.int64) > sizes[:, None]
    return bits


def block_keys(bits: np.ndarray) -> np.ndarray:
    """The bits of each block as one number, which holds the number of the block too."""
    places = 1 << np.arange(BLOCK_BITS, dtype=np.int32)
    return np.stack([bits[:, block] @ places + (number << BLOCK_BITS) for number, block in enumerate(_BLOCKS)], axis=1).astype(np.int32)


def bucket_pairs(bucket: np.ndarray, node: np.ndarray, sketch: np.ndarray, cut: tuple = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of nodes (a, b) that share a bucket and have close sketches, and the rows (bucket, node) to look at again.

    Rows lie in the order of bucket and node, and are compared in slices of a bucket. Where few pairs of a slice are
    close, all of them are returned. Where many are, as among edited copies of one line, each node is paired with
    the neighbour that is closest to all others, mostly the line that the copies were made from. The rest of these pairs
    is left to a second search, which needs the rows; so are the pairs between the slices of a bucket.
    ``cut`` names buckets with more rows than are given here.
    """
    new = np.ones(len(bucket), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (node[1:] != node[:-1])
    bucket, node, sketch = bucket[new], node[new], sketch[new].view(np.uint64)
    row = np.arange(len(bucket), dtype=np.int32)
    start, end = np.searchsorted(bucket, bucket), np.searchsorted(bucket, bucket, "right")
    part = np.cumsum((row - start) % SLICE == 0) - 1
    left = np.searchsorted(part, part, "right") - row
    a, b, far = [row[:0]], [row[:0]], [np.zeros(0, np.uint8)]
    x = row
    for step in range(1, SLICE):
        x = x[left[x] > step]
        if not len(x):
            break
        changed = np.bitwise_count(sketch[x] ^ sketch[x + step])
        close = changed <= MOST_CHANGED
        a.append(x[close])
        b.append(x[close] + np.int32(step))
        far.append(changed[close])
    a, b, near = np.concatenate(a), np.concatenate(b), MOST_CHANGED + 1.0 - np.concatenate(far)
    again = (end - start > SLICE) | np.isin(bucket, cut)
    many = (np.bincount(part[a], minlength=len(row)) > FEW_PAIRS * np.bincount(part, minlength=len(row)))[part[a]]
    if many.any():
        a, b, dense_a, dense_b, near = a[~many], b[~many], a[many], b[many], near[many]
        central = np.bincount(dense_a, near, len(row)) + np.bincount(dense_b, near, len(row))
        one, other = np.concatenate((dense_a, dense_b)), np.concatenate((dense_b, dense_a))
        order = np.lexsort((central[other], one))
        one, other = one[order], other[order]
        best = np.append(one[1:] != one[:-1], True)
        again[one] = True
        a, b = (np.concatenate((old, end(one[best], other[best]))) for old, end in ((a, np.minimum), (b, np.maximum)))
    return node[a], node[b], bucket[again], node[again]


def with_sketch(line_id: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """The ids with their last ``SHARED`` bits replaced by those of the sketch, so that a row with the sketch needs only the others."""
    return line_id >> SHARED << SHARED | sketch & (1 << SHARED) - 1


def _unpacked(batch):
    """Rows (bucket, node, sketch) of rows (place, sketch): a place is the bucket's number and what the node has besides its sketch."""
    import pyarrow as pa

    place, sketch = (column.to_numpy() for column in batch.columns)
    return pa.RecordBatch.from_arrays([pa.array((place >> 64 - SHARED).astype(np.int32)), pa.array(with_sketch(place << SHARED, sketch)),
                                       batch.column(1)], names=["bucket", "node", "sketch"])


def _candidates(batches: Iterator) -> Iterator:
    """``bucket_pairs`` of rows (bucket, node, sketch) in the order of bucket and node: pairs (a, b), and rows (a, bucket)."""
    import pyarrow as pa

    held, cut = tuple(np.zeros(0, t) for t in (np.int32, np.int64, np.int64)), -1
    for batch in chain(batches, [None]):
        rows, before = held, cut
        whole = len(rows[0])
        if batch is not None:
            rows = tuple(np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns))
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last bucket may go on
            if len(rows[0]) - whole > SLICE:  # of a large one, only the last slice waits for the rest
                whole, cut = whole + (len(rows[0]) - whole - 1) // SLICE * SLICE, int(rows[0][-1])
        held = tuple(column[whole:] for column in rows)
        if whole:
            a, b, bucket, node = bucket_pairs(*(column[:whole] for column in rows), (before, cut))
            a, b = np.unique(np.stack((a, b)), axis=1) if len(a) else (a, b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((a, node))), pa.concat_arrays([pa.array(b), pa.nulls(len(node), pa.int64())]),
                 pa.concat_arrays([pa.nulls(len(a), pa.int32()), pa.array(bucket)])], names=["a", "b", "bucket"])


def missing_links(node: np.ndarray, component: np.ndarray, lines: list[str], similarity: float) -> list[tuple[int, int]]:
    """Links between similar lines of different components, as many as it takes to connect these.

    Lines that have too few words in common cannot be similar; only the others are compared word by word.
    """
    words, offsets = word_hashes([comparable(line) for line in lines])
    code, sizes, label = np.unique(words, return_inverse=True)[1], np.diff(offsets), component.copy()
    mine, found = np.zeros(len(words), bool), []
    for x in range(len(lines) - 1):
        if (label[x + 1:] == label[x]).all():
            continue
        own = code[offsets[x]:offsets[x + 1]]
        mine[own] = True
        common = np.add.reduceat(mine[code[offsets[x + 1]:]], offsets[x + 1:-1] - offsets[x + 1], dtype=np.int64)
        mine[own] = False
        enough = common >= similarity * np.maximum(sizes[x + 1:], sizes[x]) - 1e-6
        for y in np.flatnonzero(enough & (label[x + 1:] != label[x])) + x + 1:
            if label[y] != label[x] and edit_similarity(own.tolist(), code[offsets[y]:offsets[y + 1]].tolist()) >= similarity - 1e-9:
                found.append((int(node[x]), int(node[y])))
                label[label == label[y]] = label[x]
    return found


def edit_similarity(a: list, b: list) -> float:
    """1 minus the share of words to insert, delete or replace to turn one list into the other.

    Words that both lists begin or end with need no edit, so only the part between
    them is compared. The columns of the edit table are single large integers, so a
    row costs a few additions even for very long lines.
    """
    if len(a) < len(b):
        a, b = b, a
    longest, start, end = len(a), 0, 0
    while start < len(b) and a[start] == b[start]:
        start += 1
    while end < len(b) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not b:
        return 1 - len(a) / max(longest, 1)
    where: dict[object, int] = {}
    for i, word in enumerate(b):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << len(b)) - 1, 1 << (len(b) - 1)
    up, down, distance = full, 0, len(b)
    for word in a:
        same = where.get(word, 0)
        zero = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(zero | up) & full, up & zero
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | ~(zero | rise) & full, rise & zero
    return 1 - distance / longest


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    def hashed(lines: pd.Series) -> Iterator[list[int]]:
        for texts in blocks(lines):
            words, offsets = word_hashes([comparable(text) for text in texts])
            yield from (words[i:j].tolist() for i, j in zip(offsets, offsets[1:]))

    return pd.Series([edit_similarity(x, y) for x, y in zip(hashed(a), hashed(b))], dtype=float)


def _row_id(key: str, text: str) -> Column:
    """Tells rows apart by key and text, so that repeated keys do no harm."""
    return F.xxhash64(F.col(key), F.col(text))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                   least_words: int = LEAST_WORDS, least_fuzzy_words: int = LEAST_FUZZY_WORDS) -> DataFrame:
    """Where lines repeat an earlier line: ``key``, row_id, line_no (from 1) and line_group.

    The first occurrence, by key and line number, is not listed. Lines of fewer
    than ``least_words`` words are left alone, and those of fewer than
    ``least_fuzzy_words`` only repeat equal lines, as one word more or less makes
    them another line. Repeated rows of a document count as one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), *T.StructType.fromDDL(
        "row_id long, line_no int, line_id long, node long, sketch long, blocks array<int>").fields])
    plain = docs.select(F.col(key).alias("key"), _row_id(key, text).alias("row_id"), F.coalesce(text, F.lit("")).alias("text"))

    def occurrences(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            at = 0
            for texts in blocks(batch.column(2).to_pylist()):
                cut = [t.split("\n") for t in texts]
                row = np.repeat(np.arange(len(cut)), list(map(len, cut)))
                lines = [line for c in cut for line in c]
                number = np.arange(len(lines)) - np.searchsorted(row, row) + 1
                words, offsets = word_hashes([comparable(line) for line in lines])
                used = np.flatnonzero(np.diff(offsets) >= max(1, least_words))
                words, offsets = _chosen(words, offsets, used)
                line_id, sizes = line_ids(words, offsets), np.diff(offsets)
                new = np.zeros(len(used), bool)  # the hash goes with a line's first occurrence here
                first, same = np.unique(line_id, return_index=True, return_inverse=True)[1:]
                new[first] = True
                new &= sizes >= least_fuzzy_words
                bits = simhash(*distinct_words(*_chosen(words, offsets, np.flatnonzero(new))))
                sketch = np.zeros(len(used), np.int64)
                sketch[new] = np.packbits(bits[:, :64], axis=1).view(np.int64)[:, 0]
                node = np.where(sizes >= least_fuzzy_words, with_sketch(line_id, sketch[first][same]), line_id)
                ends = np.concatenate(([0], np.cumsum(new) * BLOCKS)).astype(np.int32)
                source = pa.array(row[used] + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(source), batch.column(1).take(source), pa.array(number[used], pa.int32()),
                     pa.array(line_id), pa.array(node), pa.array(sketch), pa.ListArray.from_arrays(pa.array(ends), pa.array(block_keys(bits).ravel()))],
                    names=schema.names)
                at += len(texts)

    path = output_dir(docs.sparkSession, "lines")
    plain.mapInArrow(occurrences, schema).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    # A row for each block of each line is most of what is shuffled, so bucket and line share one number.
    buckets = found.select(F.explode("blocks").alias("bucket"), "node", "sketch").select(
        F.shiftleft(F.col("bucket").cast("long"), 64 - SHARED).bitwiseOR(F.shiftrightunsigned("node", SHARED)).alias("place"), "sketch")
    candidates = (buckets.repartition(F.shiftright("place", 64 - SHARED)).sortWithinPartitions("place")
                  .mapInArrow(lambda batches: _candidates(map(_unpacked, batches)), "a long, b long, bucket int").checkpoint())
    pairs = candidates.filter("b is not null").select("a", "b").distinct().checkpoint()

    def texts(wanted: DataFrame) -> DataFrame:
        """One line for each node of ``wanted``."""
        samples = (found.join(bounded_broadcast(wanted.checkpoint()), "node", "left_semi").groupBy("node")
                   .agg(F.min(F.struct("row_id", "line_no")).alias("at")).select("node", "at.*").checkpoint())
        return (plain.join(bounded_broadcast(samples), "row_id")
                .select("node", F.element_at(F.split("text", "\n", -1), F.col("line_no")).alias("line"))
                .dropDuplicates(["node"]))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of lines that are similar enough."""
        both = texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        return (pairs.join(both.select(F.col("node").alias("a"), F.col("line").alias("line_a")), "a")
                .join(both.select(F.col("node").alias("b"), F.col("line").alias("line_b")), "b")
                .filter(_similarity("line_a", "line_b") >= similarity - 1e-9).select("a", "b"))

    def rest(groups: DataFrame) -> DataFrame:
        """The links (a, b) that ``groups`` lack, from all pairs of lines in the buckets with too many of them."""
        members = (candidates.filter("b is null").select("bucket", F.col("a").alias("node")).distinct()
                   .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        # Any two tiles of a bucket meet in one task, so its size bounds no task.
        mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
                 .filter("low < high").select("bucket", "tiles"))
        unsettled = members.join(mixed, "bucket").withColumn("own", F.expr("pmod(node, tiles)")).checkpoint()
        lines = texts(unsettled.select("node").distinct())
        tiled = unsettled.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
            "bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node", "component")

        def compared(group: pd.DataFrame) -> pd.DataFrame:
            found = missing_links(group["node"].to_numpy(), group["component"].to_numpy(), group["line"].tolist(), similarity)
            return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

        return tiled.join(lines, "node").groupBy("bucket", "x", "y").applyInPandas(compared, "a long, b long").distinct().checkpoint()

    groups = connected_components(links(pairs))
    more = rest(groups)
    if not more.isEmpty():
        groups = connected_components(groups.select("node", "component").union(more).toDF("a", "b"))
    # All lines are shuffled once, by node; only those with similar lines also meet by group.
    every, place = found.select("key", "row_id", "line_no", "line_id", "node").repartition("node"), F.struct("key", "row_id", "line_no")
    firsts = every.groupBy("node").agg(F.min(place).alias("first"), F.min("line_id").alias("least"))
    group_firsts = groups.join(firsts, "node").groupBy("component").agg(F.min("first").alias("group_first"), F.min("least").alias("line_group"))
    return (every.join(firsts, "node").join(groups.join(group_firsts, "component"), "node", "left")
            .filter(~place.eqNullSafe(F.coalesce("group_first", "first")))
            .select(F.col("key").alias(key), "row_id", "line_no", F.coalesce("line_group", "line_id").alias("line_group")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove the lines that repeat an earlier one, and the documents that lose all their words by it.

    All columns stay; ``n_chars``, if there is one, is set to the new length of
    a changed text. Null and empty texts stay as they are.
    """
    cuts = repeated_lines(docs, key, text).groupBy("row_id").agg(F.collect_set("line_no").alias("cut"))  # at most a text's lines
    # The input columns stay in one struct, where their names cannot clash.
    marked = docs.select(F.struct("*").alias("row"), _row_id(key, text).alias("row_id")).join(cuts, "row_id", "left")
    row, changed = F.col("row"), F.col("cut").isNotNull()
    kept = F.array_join(F.filter(F.split(row[text], "\n", -1), lambda line, i: ~F.array_contains("cut", i + 1)), "\n")
    left = marked.filter(~changed | kept.rlike(r"[\p{L}\p{N}]"))
    new = {text: F.when(changed, kept).otherwise(row[text])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(kept)).otherwise(row["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*[new.get(name, row[name]).alias(name) for name in docs.columns])


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of ``documents`` that repeat an earlier line: doc_id, line_no and line_group."""
    return repeated_lines(load(spark, tables_dir, "documents")).select("doc_id", "line_no", "line_group")
