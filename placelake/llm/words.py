"""Words of many texts at once, as 64-bit hashes.

Splitting text into Python strings costs more than hashing it. Here the UTF-8
bytes of an Arrow batch are classed and hashed in whole arrays. Hashes are the
same in every process, so tasks can exchange them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space separates words; nothing else does.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.Generator(np.random.PCG64(20))
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed at a time, so that the arrays stay in the processor's cache.
SPAN = 1 << 17


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_STEP, SPAN), _powers(_BACK, SPAN)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in a row, and where each text's words begin.

    The second array has one entry more than there are texts. NULL has no
    words. With ``lower``, A-Z count as a-z.
    """
    texts = pc.fill_null(texts, "")
    bounds = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data and len(texts) else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        size = SPAN
        while True:  # end the span between two words or texts
            end = min(at + size, len(data))
            word = IS_WORD[data[at:end]]
            first = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
            if end == len(data):
                break
            gaps = np.flatnonzero(~word)
            cut = max(gaps[-1] + 1 if len(gaps) else 0, first[-1] if len(first) else 0)
            if cut:
                end, word = at + cut, word[:cut]
                break
            size *= 2
        part = data[at:end]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = first[first < len(part)]
        begins[inner] = word[inner]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        before = inner[inner > 0] - 1
        ends[before] = word[before]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = (_UP, _DOWN) if len(part) <= SPAN else (_powers(_STEP, len(part)), _powers(_BACK, len(part)))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[part] if lower else part] * up[:len(part)], out=total[1:])
        hashes.append(mixed((total[ends] - total[begins]) * down[begins]))
        starts.append(begins + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words, by doubling."""
    out, done, part, length = None, 0, hashes, 1
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    while length <= size:
        if size & length:
            piece = part[done:done + count]
            out = piece.copy() if out is None else out * np.uint64(pow(_STEP, length, 2**64)) + piece
            done += length
        if 2 * length <= size:
            part = part[:-length] * np.uint64(pow(_STEP, length, 2**64)) + part[length:]
        length *= 2
    return mixed(out)
