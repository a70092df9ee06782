"""Word shingles and MinHash signatures of texts, as numpy arrays.

These helpers run inside Arrow batches on the executors. Hashes are 64 bits
wide and do not depend on the process, so signatures of different tasks agree.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Fixed seed: signatures made at different times can be compared.
SEED = 20240229


def constants(n: int, stream: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return np.random.default_rng([SEED, stream]).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_PLACE = constants(64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a UTF-8 text: A-Z lower-cased, split at ASCII white space."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; the whole sequence if it is shorter."""
    width = min(width, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _PLACE[k]
    return mix(total)


class MinHash:
    """Minima of ``bands * rows`` universal hash functions, and a key for each band."""

    BLOCK = 512

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        self.scale, self.shift = constants(bands * rows, 1)[:, None], constants(bands * rows, 2)[:, None]
        self.place, self.band = constants(rows, 3), constants(bands, 4)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(self.bands * self.rows, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), self.BLOCK):
            block = self.scale * shingles[None, at : at + self.BLOCK]
            block += self.shift
            np.minimum(low, block.min(axis=1), out=low)
        return low

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Band keys of one signature or of each row of several, as signed 64-bit integers."""
        parts = signatures.reshape(*signatures.shape[:-1], self.bands, self.rows)
        return mix((parts * self.place).sum(axis=-1, dtype=np.uint64) + self.band).view(np.int64)


def spanning_links(n: int, linked) -> list[tuple[int, int]]:
    """Links that connect items 0..n-1 just as all their links do.

    ``linked(i, rest)`` says which of the items ``rest`` link with item ``i``.
    Each item is asked once, about items not reached yet, so the result has
    fewer than ``n`` links however many pairs are alike.
    """
    found, rest = [], np.arange(n)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = linked(i, rest)
            found.extend((int(i), int(j)) for j in rest[near])
            queue.extend(rest[near])
            rest = rest[~near]
    return found
