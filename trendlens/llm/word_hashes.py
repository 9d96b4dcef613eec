"""64-bit hashes of a text's words and word shingles, computed for whole texts at a time."""

from __future__ import annotations

import numpy as np

#: ASCII letters in lower case and digits as they are; other ASCII characters separate words.
#: Bytes of longer characters belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PIECE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * _SPREAD
    return codes ^ (codes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order; long texts are read in pieces that end between words."""
    text, found, start = text.translate(WORD_BYTES), [], 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        chars = np.frombuffer(text, np.uint8, end - start, start)
        start = end
        inside = np.flatnonzero(chars != 32)
        if not len(inside):
            continue
        first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
        length = np.diff(first, append=len(inside))
        place = np.arange(len(inside)) - np.repeat(first, length)
        powers = np.cumprod(np.full(int(length.max()), _ODD))
        found.append(_mixed(np.add.reduceat((chars[inside] + np.uint64(1)) * powers[place], first)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """One hash per run of ``size`` words, repeats included; none if there are fewer words."""
    total = len(words) - size + 1
    if total < 1:
        return np.zeros(0, np.uint64)
    codes = words[:total].copy()
    for k in range(1, size):
        codes = codes * _ODD + words[k:k + total]
    return _mixed(codes)
