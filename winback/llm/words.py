"""Hashes of the words of whole texts, computed on UTF-8 bytes with numpy.

Spark hands a task its rows as Arrow batches.  The functions here cut a batch
into chunks of bounded size and turn each chunk's texts into one array of 64-bit
word hashes, so that no Python object is made per word.  A text longer than a
chunk forms a chunk of its own and is still read whole.

A hash depends only on the word's bytes: it is the same in every task, Python
process and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)      # odd, so powers have inverses modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32
SAME_BYTES = np.arange(256, dtype=np.uint8)


def _byte_set(outside: Iterable[int]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(outside)] = False
    return inside


# Words are what stands between blanks: space, tab, line feed, \v, \f and carriage return.
BETWEEN_BLANKS = _byte_set([0x20, *range(0x09, 0x0E)])
# Words are runs of ASCII letters and digits and of any characters beyond ASCII.
# Upper-case letters count, as texts are lower-cased first.
ALPHANUMERIC = _byte_set([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                          *range(0x7B, 0x80)])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """The words of several texts: text i has hashes[offsets[i]:offsets[i + 1]].

    starts and ends are the words' byte positions in `data`, all texts' bytes in a row.
    stems holds, for each length asked for, the hashes of the words' first bytes; a word
    that is no longer than that has its own hash there.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    stems: list[np.ndarray]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and where each text begins; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words(texts: pa.Array, inside: np.ndarray, fold: np.ndarray = LOWER_ASCII,
          stem_bytes: tuple[int, ...] = ()) -> Words:
    """Hash every word of `texts`; `inside` says which bytes belong to words."""
    data, offsets = text_bytes(texts)
    member = inside[data]
    begins = member.copy()
    begins[1:] &= ~member[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = member[heads]
    stops = member.copy()
    stops[:-1] &= ~member[1:]
    tails = heads[heads > 0] - 1
    stops[tails] = member[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    size = 1 << max(len(data), CHUNK_BYTES).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[fold[data]] * up[:len(data)], out=sums[1:])
    hashes, *stems = (mix((sums[stop] - sums[starts]) * down[starts])
                      for stop in (ends, *(np.minimum(starts + n, ends) for n in stem_bytes)))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, stems)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch of bytes, from its start to before its end."""
    up, down = _powers(1 << max(len(data), CHUNK_BYTES).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n consecutive entries; one for each place it can start."""
    m = max(len(hashes) - n + 1, 0)
    out = np.zeros(m, np.uint64)
    for j in range(n):
        out = out * _GRAM + hashes[j:j + m]
    return mix(out + np.uint64(n))


def whole_grams(offsets: np.ndarray, n: int) -> np.ndarray:
    """For each place in the concatenated words where a run of n can start: does it end in the same text?"""
    m = max(int(offsets[-1]) - n + 1, 0)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:m]
    return np.arange(m) + n <= ends


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def long_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow array of lists: the first counts[0] values, the next counts[1], ..."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
