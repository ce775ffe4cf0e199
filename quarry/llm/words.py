"""Fingerprints of words, computed for a whole text at once.

A word's fingerprint is its bytes' polynomial modulo 2**64 in an odd base, mixed; it comes from running totals, so it
costs a few numpy steps per text. Different words of a corpus get different fingerprints but for odds of about 2**-64
per pair.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\x0b\f\r"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number, reversibly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Splits texts at the bytes in `between` and fingerprints the words; A-Z count as a-z if `fold`."""

    def __init__(self, between: bytes = WHITE_SPACE, fold: bool = True):
        self.between = bytes(b in between for b in range(256))
        self.folded = bytes(b + 32 if fold and 65 <= b < 91 else b for b in range(256))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 2 * len(self.powers))
            steps = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
            for step in steps:
                step[0] = 1
            self.powers, self.inverses = map(np.multiply.accumulate, steps)

    def totals(self, data: bytes) -> np.ndarray:
        """Running totals of a text's bytes, for `spans`."""
        self._reach(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        value = np.frombuffer(data.translate(self.folded), np.uint8).astype(np.uint64)
        value += np.uint64(1)
        value *= self.powers[:len(data)]
        np.cumsum(value, out=total[1:])
        return total

    def spans(self, total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the bytes from each start to the end beside it."""
        return mix((total[ends] - total[starts]) * self.inverses[starts])

    def __call__(self, text: str | None) -> np.ndarray:
        """Fingerprints of the text's words, in order."""
        data = (text or "").encode("utf-8", "surrogatepass")
        gap = np.ones(len(data) + 2, np.int8)
        gap[1:-1] = np.frombuffer(data.translate(self.between), np.int8)
        edges = np.flatnonzero(np.diff(gap))
        return self.spans(self.totals(data), edges[::2], edges[1::2])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every `size` words in a row."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + words[i:i + n] + np.uint64(i + 1))
    return out
