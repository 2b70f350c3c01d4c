"""Vectorised hashes of words and character n-grams, shared by the text operators.

Texts are handled in blocks of about a megabyte. A block is one array of bytes
with a line break after each text, so one numpy call covers many short texts
and a long text never needs more than a small multiple of its own size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_CHARS = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)

SPACE, WORD, SYMBOL = 0, 1, 2
_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[[*range(33), 127]] = SPACE
_KIND[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
       *range(128, 256)]] = WORD

#: Letters of scripts written without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese), and their punctuation.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def comparable(text: str) -> str:
    """The text in lower case, with each letter of a script without spaces as a word of its own."""
    text = text.lower()
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", _WIDE_MARKS.sub(" ", text))


def blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS, extra: int = 1) -> Iterator[list[str]]:
    """Cut a batch into runs of texts of about ``limit`` characters; null counts as empty.

    ``extra`` is what each text costs besides its length.
    """
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1]) + extra
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def joined(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line break, and the n + 1 offsets of the texts."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(part) + 1 for part in parts], out=offsets[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), offsets


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _base_powers(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, n), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes anywhere."""
    power, inverse = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def tokens(data: np.ndarray, symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of runs of letters and digits and, on request, of runs of symbols."""
    kind = _KIND[data]
    if not symbols:
        kind = kind & WORD
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts = np.concatenate(([0], edges))
    ends = np.concatenate((edges, [len(data)]))
    real = kind[starts] != SPACE
    return starts[real], ends[real]


def word_hashes(texts: Sequence[str], symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of each text, and the n + 1 offsets of the texts in that array."""
    data, offsets = joined(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    starts, ends = tokens(data, symbols)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two offsets; empty segments give 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        sums[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return sums
