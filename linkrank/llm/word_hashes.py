"""Hashes of all words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_CAPITALS = bytes(range(65, 91))


def _byte_table(breaks: bytes) -> bytes:
    """Maps word breaks to zero, A-Z to a-z and every other byte to itself.

    Where NUL is no break, it becomes 0xFF, a byte that UTF-8 never uses.
    """
    table = bytearray(range(256))
    table[0] = 0xFF
    for b in _CAPITALS:
        table[b] = b + 32
    for b in breaks:
        table[b] = 0
    return bytes(table)


#: Words are runs of anything but ASCII white space.
BY_SPACE = _byte_table(b"\x00 \t\n\x0b\x0c\r"[1:])
#: Words are runs of letters and digits; other alphabets' characters all count as letters.
BY_LETTER = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_BLOCK = 1 << 20
_rng = np.random.default_rng(20260301)
_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others, in place."""
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as asked for."""

    up = down = np.ones(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * _BLOCK)
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64))
        return cls.up, cls.down


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of translated bytes that end with a break."""
    inside = data != 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[::2], edge[1::2]
    up, down = _Powers.upto(len(data))
    sums = np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - before) * down[starts]), starts


def hash_words(texts: Sequence[str], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin.

    The second array has one entry more than there are texts. Equal words have equal hashes;
    different ones differ but for a chance of about one in 2**60. Long input is hashed in
    blocks of about a megabyte that end at a break, so memory beyond the result stays small.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\x00".join([*(e.translate(table) for e in encoded), b""])
    ends = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = data.find(b"\x00", min(at + _BLOCK, len(data) - 1)) + 1
        h, s = _hash_block(np.frombuffer(data, np.uint8, stop - at, at))
        hashes.append(h)
        starts.append(s + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.concatenate([[0], first])


def batched(texts: Sequence[str], size: int = _BLOCK) -> Iterator[slice]:
    """Slices of the texts with about ``size`` characters each; a long text is alone or last."""
    begin, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
