"""Vectorised hashing of words and byte strings over Arrow text columns.

Texts are handled as the UTF-8 bytes Arrow already holds, half a megabyte at a
time. Substring hashes come from one running sum per slice: with byte values
``v`` and an odd base ``B``, ``sum(v[i] * B**i)`` over a substring, divided by
``B**start``, depends on its bytes alone (all modulo 2**64).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashing a slice takes some twenty times this memory in each task.
SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260202).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64, kept between calls."""
    have = _POWERS.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(1 << n.bit_length(), SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps)
    return have[: n + 1]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``max_bytes`` together, or one longer text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def running_hash(data: np.ndarray) -> np.ndarray:
    """``out[j] - out[i]`` is the unscaled hash of ``data[i:j]``."""
    out = np.empty(len(data) + 1, dtype=np.uint64)
    out[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data))[:-1], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, the same wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """``span_hashes`` of every substring of ``length`` bytes, in order."""
    n = max(len(sums) - length, 0)
    return mix((sums[length:] - sums[:n]) * powers(_BASE_INVERSE, len(sums))[:n])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(separator: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-separators, and how many precede each text.

    ``separator`` marks each byte; words never cross from one text to the next.
    """
    n = len(separator)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    edge[:-1] |= separator
    edge[1:] |= separator
    edge[0] = edge[n] = True
    word = ~separator
    starts = np.flatnonzero(edge[:-1] & word)
    ends = np.flatnonzero(edge[1:] & word) + 1
    return starts, ends, np.searchsorted(starts, offsets)
