"""Words of many texts at once, found on the bytes of an Arrow string column.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
letters count in lower case. Whole columns are scanned with numpy, a few
million bytes at a time, so no Python string is made for a word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_BITS = 44

_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES)
IS_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128)
#: Words may also be all that white space parts.
IS_TOKEN = (_CODES != 32) & ((_CODES < 9) | (_CODES > 13))
# A random odd number for each byte and for each place in a word.
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[_LOWER] | np.uint64(1)
_PLACE_VALUE = np.random.default_rng(12).integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes in slices of whole texts, each with its texts' offsets."""
    texts = texts.fill_null("") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offset_buffer, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_places(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the words of a slice: first bytes, lengths, 64-bit hashes, and where each text's words begin among them."""
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(starts[0], starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    hashes = np.add.reduceat(np.where(is_word, _BYTE_VALUE, 0)[data] * _PLACE_VALUE[place & 4095], starts)
    return starts, np.add.reduceat(inside, starts, dtype=np.int64), mixed(hashes), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a slice, and where each text's words begin among them."""
    return word_places(data, offsets, is_word)[2:]


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, with the text's number.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    whole = (at + width <= ends) | (at == np.repeat(bounds[:-1], counts))
    at, owner, ends = at[whole], owner[whole], ends[whole]
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < ends
        total = mixed(total) + np.where(there, words[np.where(there, at + k, 0)], np.uint64(0))
    return mixed(total), owner


def counted_shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text number, shingle in 44 bits, times), ordered by the first two."""
    found, owner = shingles(words, bounds, width)
    if len(bounds) > 1 << (64 - SHINGLE_BITS):
        raise ValueError("a slice holds more texts than the combined key can number")
    key = (owner.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (found >> np.uint64(64 - SHINGLE_BITS))
    key, times = np.unique(key, return_counts=True)
    return (key >> np.uint64(SHINGLE_BITS)).astype(np.int64), key & np.uint64((1 << SHINGLE_BITS) - 1), times
