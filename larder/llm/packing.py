"""Packing tokenised documents into training sequences of even cost.

The cost of a piece of text in a sequence is linear in its length for the
feed-forward layers and quadratic for attention, which stays within a document.
Each task packs the documents it reads, window by window: the longest piece
goes first, always to the cheapest sequence that still has room for it. What
fits nowhere whole is cut to fill the gaps, so only one sequence per window can
hold padding. No token leaves its task, so packing needs no shuffle.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import load

CAPACITY = 2048
WINDOW_TOKENS = 4_000_000
END_OF_TEXT = 1
TOKENIZER = "word_bpe_49k.json"
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 1024

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


# Words of Latin letters, digits and common marks, and the pieces that the tokenizer cuts them into in lower case.
_LATIN_RANGE = "!-~\xa1-\xff\u2010-\u2027"
_LATIN = re.compile(f"[{_LATIN_RANGE}]*")
_LETTERS, _DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]+")


class CachedTokenizer(dict):
    """Token ids of texts; a distinct word is encoded once while it stays in this bounded cache.

    Words can be encoded apart only by tokenizers that drop white space. Words of
    Latin letters go straight to the model, piece by piece, without the slow steps before it, where
    letters, digits and marks never join. Probes notice other tokenizers, which get whole words or texts.
    """

    def __init__(self, path: str, cached_words: int = 500_000) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer, self.cached_words, self.older = Tokenizer.from_file(path), cached_words, {}
        self.model = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        probe = "It's 12 a\n b,  c."
        self.by_word = self._whole(probe) == [i for word in probe.lower().split() for i in self._whole(word)]
        self.by_piece = False
        if self.by_word and self.tokenizer.pre_tokenizer:
            latin = [c for c in map(chr, range(0x2028)) if _LATIN.fullmatch(c)]
            shown = [self.tokenizer.pre_tokenizer.pre_tokenize_str(c) for c in latin]
            self.alphabet = {ord(c): parts[0][0] for c, parts in zip(latin, shown) if parts}  # as the model knows them
            self.by_piece = all(self._whole(word) == self._by_piece(word) for word in (
                "It's", "L'\xc9t\xe9,", "\"'s.", "x12-\xbd\xb2", "we'll've", "(A.B\u2026)!?", "'tis", "\xb5\xaa\xd7\xe5"))

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _by_piece(self, word: str) -> list[int]:
        return [token.id for piece in _PIECE.findall(word.lower()) for token in self.model.tokenize(piece.translate(self.alphabet))]

    def __missing__(self, word: bytes) -> bytes:
        """Encode a word that is not in the cache."""
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            fast = self.by_piece and _LATIN.fullmatch(text) and not self.special.search(text)
            ids = array("I", self._by_piece(text) if fast else self._whole(text)).tobytes()
        if len(self) >= self.cached_words:
            self.older = dict(self)  # words that are still in use return from there
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; null counts as empty."""
        if not self.by_word:
            return np.array(self._whole(text or ""), np.uint32)
        words = (text or "").encode("utf-8", "replace")
        # A to Z in lower case, but where that could part a letter from its accent or reveal a special token.
        words = words if b"\xcc" in words or b"\xcd" in words or b"<" in words else words.lower()
        return np.frombuffer(b"".join(map(self.__getitem__, words.split())), np.uint32)


@functools.cache
def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return CachedTokenizer(path)


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts into as few sequences as can hold them.

    Returns (document, start, length, sequence, offset) pieces. Full sequences
    are cut from long documents first. The rest is placed in descending length,
    each to the sequence of least cost with enough room; ties go to the first.
    A piece that no sequence can hold fills the roomiest ones in turn.
    """
    pieces, sequence, rest = [], 0, []
    for doc, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            pieces.append((doc, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if length > start:
            rest.append((length - start, doc, start))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    bins = -(-sum(size for size, *_ in rest) // capacity)
    room = np.full(bins, capacity)
    cost = np.zeros(bins)
    for size, doc, start in rest:
        while size:
            at = int(np.where(room >= size, cost, np.inf).argmin())
            if room[at] < size:
                at = int(room.argmax())
            part = min(size, int(room[at]))
            pieces.append((doc, start, part, sequence + at, capacity - int(room[at])))
            room[at] -= part
            cost[at] += LINEAR_COST * part + QUADRATIC_COST * part * part
            start, size = start + part, size - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, window_tokens: int = WINDOW_TOKENS, ids: bool = False) -> DataFrame:
    """Pack every row of ``docs``; one row per piece, with the token ids on request.

    A document is its token ids and one end mark, so null and empty texts give
    one token. ``sequence_id`` is unique, and offsets within one are gapless
    from 0. ``tokenizer_path`` must be readable on every executor.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructField, StructType

    added = StructType.fromDDL(PIECES + ", ids array<int>" * ids)
    result = StructType([StructField(key, docs.schema[key].dataType), *added.fields])
    schema = to_arrow_schema(result)

    def packed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        tokenizer = _tokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() << 40
        keys, tokens, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            doc, start, length, sequence, offset = np.array(pack(np.array([len(t) for t in tokens]), capacity)).T
            parts = [tokens[d][a: a + n] for d, a, n in zip(doc, start, length)]
            columns = [[keys[d] for d in doc], start, length, [zlib.crc32(part.tobytes()) for part in parts],
                       [len(tokens[d]) for d in doc], first + sequence, offset, [part.view(np.int32) for part in parts]]
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at: at + 256]
                keys += part.column(0).to_pylist()
                tokens += [np.append(t, np.uint32(END_OF_TEXT)) for t in map(tokenizer.encode, part.column(1).to_pylist())]
                held += sum(map(len, tokens[-len(part):]))
                if held >= window_tokens:
                    yield flush()
                    keys, tokens, held = [], [], 0
        if keys:
            yield flush()

    return docs.select(key, text).mapInArrow(packed, result)


def pack_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2,048 tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32 (of the ids as
    little-endian 32-bit integers), doc_tokens, sequence_id and offset.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(load(spark, tables_dir, "documents"), path)
