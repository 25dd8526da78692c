"""Word shingles of texts as hashes, many texts at a time in numpy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

WIDTH = 5
#: Shingle hashes have this many bits; the rest of a 64-bit key holds the text's
#: place in its block, so that one sort orders a whole block.
HASH_BITS = 44
#: Bytes of text that are worked on together, and texts at most.
BLOCK, MOST_TEXTS = 1 << 19, (1 << 20) - 1

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)
#: The value of each byte of a word, A-Z as a-z; 0 for bytes between words.
_VALUE = np.zeros(256, dtype=np.uint64)
for _first, _last in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _VALUE[_first:_last] = np.arange(_first, _last) + 1
_VALUE[0x41:0x5B] = _VALUE[0x61:0x7B]
_IS_WORD = _VALUE > 0
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_upto(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 1 << n.bit_length()), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of ``raw`` (UTF-8) and where it starts.

    Words are runs of ASCII letters and digits and of bytes beyond ASCII; A-Z
    count as a-z.  Each hash is a polynomial of the word's bytes.
    """
    data = np.frombuffer(raw, dtype=np.uint8)
    is_word = _IS_WORD[data]
    starts = np.flatnonzero(is_word[1:] & ~is_word[:-1]) + 1
    if len(data) and is_word[0]:
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    up, down = _powers_upto(len(data))
    return mix(np.add.reduceat(_VALUE[data] * up[:len(data)], starts) * down[starts]), starts


def _words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the texts one after another, and where each text begins and ends."""
    words, at = word_hashes(b" ".join(texts))
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1)
    last = np.searchsorted(at, ends)
    return words, np.concatenate([[0], last[:-1]]), last


def _shingles_of(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of the texts, repeats included, and the text it is from."""
    n_words = last - first
    value = words * _STEPS[0]
    for i in range(1, WIDTH):
        value[:-i] += words[i:] * _STEPS[i]
    # A text of fewer words has one shingle, of all of them.
    few = np.flatnonzero((n_words > 0) & (n_words < WIDTH))
    value[first[few]] = n_words[few].astype(np.uint64)
    for i in range(WIDTH):
        more = few[n_words[few] > i]
        value[first[more]] += words[first[more] + i] * _STEPS[i]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - WIDTH + 1, 1), 0)
    owner = np.repeat(np.arange(len(first)), n_shingles)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    return mix(value)[first[owner] + place] >> np.uint64(64 - HASH_BITS), owner


def _blocks(texts: Iterable[str]) -> Iterator[list[bytes]]:
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text.encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= BLOCK or len(held) == MOST_TEXTS:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_bags(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
    """Distinct shingles of each text and how often it has them, a block at a time.

    Yields hashes, starts, counts and a digest of each text's words in order (empty if it has
    none): text ``i`` has ``hashes[starts[i]:starts[i + 1]]``, in rising order.
    """
    for block in _blocks(texts):
        words, first, last = _words_of(block)
        digests = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() if b > a else b"" for a, b in zip(first, last)]
        yield *_bags(words, first, last), digests


def _bags(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    value, owner = _shingles_of(words, first, last)
    keys = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | value)
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    counts = np.diff(np.concatenate([firsts, [len(keys)]]))
    keys = keys[firsts]
    starts = np.searchsorted(keys, np.arange(len(first) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), starts, counts


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of one text, rising, and their counts."""
    hashes, _, counts = _bags(*_words_of([text.encode("utf-8", "surrogatepass")]))
    return hashes, counts
