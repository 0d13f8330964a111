"""Words of many texts at once as 64-bit codes, by arithmetic on whole arrays of bytes.

A word's code is a hash of its letters, so it can be counted, compared and
looked up without ever being a Python string.  The hash of a word is a
difference of two running sums over the bytes, which one pass over a batch
yields for all its words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
#: Words hashed at once; their bytes bound the running sums.
WORDS = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A reversible scramble of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LETTERS = mixed(_LOWER.astype(np.uint64) + np.uint64(1))
#: Code of the end of a text, the only one in class 0.
END = np.uint64(int(mixed(np.array([0xE0D], np.uint64))[0]) >> CLASS_BITS << CLASS_BITS)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def _codes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WORDS):
        s, e = starts[at : at + WORDS], stops[at : at + WORDS]
        first, size = s[0], int(e[-1] - s[0])
        up, down = _powers(max(1 << 20, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_LETTERS[data[first : first + size]] * up[:size], out=sums[1:])
        out[at : at + WORDS] = mixed((sums[e - first] - sums[s - first]) * down[s - first])
    # A short word makes its class by itself, a longer one by its last two bytes.
    ending = _LOWER[data[stops - 1]].astype(np.uint64) * np.uint64(256) + _LOWER[data[np.maximum(stops - 2, 0)]]
    kind = np.where(stops - starts <= 3, out, mixed(ending)) % np.uint64(CLASSES - 1) + np.uint64(1)
    return (out >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS)) | kind


def token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts' tokens, and the place after each text's last.

    Tokens are words, A-Z lower-cased and split at ASCII white space, then an
    end.  A null text is an empty one.  The lowest bits of a code are its
    word's class.
    """
    raw = texts.cast(pa.large_binary())
    at = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int64)
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    solid = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]])))
    starts, stops = edges[::2], edges[1::2]
    # Texts lie side by side; a word that runs on into the next text is cut there.
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    cuts = np.unique(inner[solid[inner] & solid[inner - 1]]) if len(inner) else inner
    starts, stops = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([stops, cuts]))
    codes = _codes(data, starts, stops) if len(starts) else np.zeros(0, np.uint64)
    words = np.searchsorted(starts, at[1:])
    return np.insert(codes, words, END), words + np.arange(1, len(words) + 1)
