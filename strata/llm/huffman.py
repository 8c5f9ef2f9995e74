"""Canonical length-limited Huffman codes over arrays of token ids.

Every document's bits start at a full byte. A checkpoint holds the bit offset
of each block of ``BLOCK`` tokens, so blocks decode independently: all blocks
of a batch advance together, one table lookup per token.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, dtype=np.int64)[order]
    merged, levels = leaves, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Codes of a set of symbols, given each symbol's code length."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = np.asarray(symbols)[order], np.asarray(lengths, dtype=np.int64)[order]
        self.bits = int(lengths.max(initial=1))
        share = 1 << (self.bits - lengths)
        code = (np.cumsum(share) - share) >> (self.bits - lengths)
        top = int(symbols.max(initial=0)) + 1
        self.code, self.width = np.zeros(top, dtype=np.uint32), np.zeros(top, dtype=np.int64)
        self.code[symbols], self.width[symbols] = code, lengths
        self.symbol_at = np.zeros(1 << self.bits, dtype=np.uint32)
        self.width_at = np.ones(1 << self.bits, dtype=np.int64)
        self.symbol_at[: share.sum()] = np.repeat(symbols, share)
        self.width_at[: share.sum()] = np.repeat(lengths, share)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents of ``sizes`` (all positive) tokens: bytes, bytes per document, bit offset per block."""
        width = self.width[ids]
        ends = np.cumsum(width)
        at = ends - width
        first = np.cumsum(sizes) - sizes
        n_bytes = (np.add.reduceat(width, first) + 7) // 8 if len(sizes) else np.zeros(0, dtype=np.int64)
        own = at[first] if len(sizes) else at
        inside = at - np.repeat(own, sizes)  # bit offset in the document
        at = inside + np.repeat(8 * (np.cumsum(n_bytes) - n_bytes), sizes)
        value = self.code[ids] << (32 - width - (at & 7)).astype(np.uint32)
        total = int(n_bytes.sum())
        out = np.zeros(total + 4)
        for k in range(4 if self.bits > 17 else 3):
            # Codes never share a bit, so adding them up sets each byte.
            out += np.bincount((at >> 3) + k, weights=(value >> np.uint32(24 - 8 * k)) & np.uint32(255), minlength=total + 4)
        place = np.arange(len(ids)) - np.repeat(first, sizes)
        return out[:total].astype(np.uint8), n_bytes, inside[place % BLOCK == 0].astype("<u4")

    def decode(self, data: np.ndarray, n_bytes: np.ndarray, sizes: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """The ids of documents encoded by ``encode``, one document after the other."""
        blocks = (sizes + BLOCK - 1) // BLOCK
        padded = np.concatenate([data, np.zeros(4, dtype=np.uint8)]).astype(np.uint32)
        window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
        at = np.repeat(8 * (np.cumsum(n_bytes) - n_bytes), blocks) + checkpoints
        nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(BLOCK, np.repeat(sizes, blocks) - nth * BLOCK)
        out = np.empty((len(at), BLOCK), dtype=np.uint32)
        end, shift = 8 * len(data), np.uint32(32 - self.bits)
        for k in range(int(left.max(initial=0))):
            bits = (window[at >> 3] << (at & 7).astype(np.uint32)) >> shift
            out[:, k] = self.symbol_at[bits]
            at = np.minimum(at + self.width_at[bits], end)
        return out[np.arange(BLOCK) < left[:, None]]
