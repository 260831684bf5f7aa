"""Encoding texts word by word: most words of a corpus recur, so each is encoded once a worker."""

import sys

import numpy as np

CACHE_BYTES = 128 << 20
LARGEST_KEY = 200  # bytes; longer words, such as whole sentences without spaces, hardly recur


class WordCache(dict):
    """``cache[word]`` computes a word's value once. Words above ``LARGEST_KEY`` are not kept, and when the kept ones
    fill ``limit`` bytes they are dropped; what is missing is computed again when met."""

    def __init__(self, compute, limit: int = CACHE_BYTES):
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0

    def __missing__(self, word):
        value = self.compute(word)
        key_size = sys.getsizeof(word)
        if key_size <= LARGEST_KEY:
            size = 100 + key_size + sys.getsizeof(value)  # with the entry itself
            if self.held + size > self.limit:
                self.clear()
                self.held = 0
            self.held += size
            self[word] = value
        return value


def slices(batch, rows: int = 512):
    """A record batch in parts of at most ``rows`` rows, so that results stay small."""
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def id_lists(encoded: list[bytes]):
    """Offsets and values of an Arrow list column from the int32 ids of each text."""
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    return np.concatenate(([0], np.cumsum(sizes))), np.frombuffer(b"".join(encoded), np.int32)
