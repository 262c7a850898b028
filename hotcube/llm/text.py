"""Byte-level text helpers shared by the corpus operators.

A *word* is a run of bytes other than the ASCII white space 0x20 and
0x09-0x0D, which is exactly how ``bytes.split()`` cuts; other Unicode spaces
are ordinary characters. Runs of ``n`` words are compared through 64-bit
hashes computed for a whole text at once with numpy, so the cost per word
does not depend on ``n``.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20_290_131).integers(0, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << max(12, (n - 1).bit_length())
        base = np.full(size, _ODD, np.uint64)
        back = np.full(size, pow(_ODD, -1, 2**64), np.uint64)
        base[0] = back[0] = 1
        _powers, _inverses = np.cumprod(base), np.cumprod(back)
    return _powers, _inverses


def window_hashes(words: list[bytes], n: int = 5) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words, in order.

    A text with fewer words is a single run of all of them; no words give no
    hashes. Equal runs get equal hashes in every process; different runs get
    different ones but for chance collisions of 64 bits.
    """
    if not words:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    powers, inverses = _tables(len(joined) + 1)
    prefix = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_SYMBOLS[joined] * powers[:len(joined)], out=prefix[1:])
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    n = min(n, len(words))
    starts, ends = starts[:len(words) - n + 1], ends[n - 1:]
    return mix((prefix[ends] - prefix[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
