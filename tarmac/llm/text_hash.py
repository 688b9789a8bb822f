"""Word and shingle hashes of many texts at once, as numpy arrays.

Hashes depend on the words alone, so they agree between tasks, executors and runs. A word's
hash is a polynomial over its bytes taken from one running sum, which costs a few array passes
per byte and no Python step per word.
"""

from __future__ import annotations

import numpy as np

# Bytes handled at once; bounds the working arrays whatever the length of a text.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[0] = 0


class _Tables(dict):
    """Tables kept by the process that made them: a function that is sent to the executors takes none along."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


def byte_classes(is_word) -> np.ndarray:
    """A 256-entry table: 0 for bytes between words, else the byte with A-Z lower-cased.

    The byte 0 can be part of a word too. It becomes 65, which no lower-cased byte is.
    """
    lowered = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([b or 65 if is_word(b) else 0 for b in lowered], dtype=np.uint8)


# Words are runs of anything but ASCII white space.
SPACED = byte_classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words are runs of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = byte_classes(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, BLOCK + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors)
    return table


def _block_hashes(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of ``block``, which ends between words."""
    edges = np.flatnonzero(np.diff((block != 0).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[0::2], edges[1::2]
    terms = _BYTE_CODES[block] * _power_table(_BASE, len(block))[: len(block)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(block))[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the index of each text's first word.

    The second array has one entry more than ``texts``: text i owns words [o[i], o[i + 1]).
    """
    data = classes[np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)]
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(data[at:end] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word fills the block: take all of it
                later = np.flatnonzero(data[end:] == 0)
                end = end + int(later[0]) + 1 if len(later) else len(data)
        s, h = _block_hashes(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))).astype(np.int64)
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive words; entry i covers words i to i + k - 1."""
    m = len(words) - k + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    total = words[:m].copy()
    for j in range(1, k):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : m + j]
    return mix(total)


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text is empty."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
