"""Patched frame-of-reference packing of unsigned integers, in blocks of 1,024.

A block stores its least value, the bit width that holds nine tenths of
its values less that minimum, those low bits of every value, and for the
values that don't fit an exception list of position and remaining high
bits. A block's 1,024 values are packed as 32 rows of 32 lanes, so that
all blocks of one width are packed with a few array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
LANES = 32
FITTING = 0.9
BLOCK_HEAD = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
EXCEPTION = np.dtype([("position", "<u2"), ("high", "<u4")])


def _bit_width(values: np.ndarray) -> np.ndarray:
    return np.where(values > 0, np.floor(np.log2(np.maximum(values, 1).astype(np.float64))).astype(np.int64) + 1, 0)


def pack(values: np.ndarray, offset: int = 0) -> tuple[bytes, np.ndarray]:
    """Pack ``values`` (uint32) and index the blocks; ``offset`` is added to every block's start.

    The last block is filled up with its last value; the reader cuts it.
    """
    if not len(values):
        return b"", np.zeros(0, BLOCK_HEAD)
    blocks = -(-len(values) // BLOCK)
    grid = np.full(blocks * BLOCK, values[-1], np.uint32)
    grid[: len(values)] = values
    grid = grid.reshape(blocks, BLOCK)
    least = grid.min(axis=1)
    grid = grid - least[:, None]
    fitting = np.partition(grid, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)]
    width = _bit_width(fitting)
    over = grid >> width[:, None].astype(np.uint64) if width.max() >= 32 else grid >> width[:, None].astype(np.uint32)
    at, position = np.nonzero(over)
    exceptions = np.zeros(len(at), EXCEPTION)
    exceptions["position"], exceptions["high"] = position, over[at, position]
    counts = np.bincount(at, minlength=blocks)
    heads = np.zeros(blocks, BLOCK_HEAD)
    heads["least"], heads["width"], heads["exceptions"] = least, width, counts
    sizes = width * (BLOCK // 8) + counts * EXCEPTION.itemsize
    heads["start"] = offset + np.concatenate([[0], np.cumsum(sizes)[:-1]])
    packed: list[bytes] = [b""] * blocks
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        for block, words in zip(same, _pack_width(grid[same], int(w)), strict=True):
            packed[block] = words.tobytes()
    ends = np.cumsum(counts)
    return b"".join(
        packed[i] + exceptions[end - n : end].tobytes() for i, (end, n) in enumerate(zip(ends, counts, strict=True))
    ), heads


def _pack_width(grid: np.ndarray, width: int) -> np.ndarray:
    low = (grid & np.uint32((1 << width) - 1)).reshape(-1, 32, LANES)
    words = np.zeros((len(low), width, LANES), np.uint32)
    for row in range(32):
        word, shift = divmod(row * width, 32)
        words[:, word] |= low[:, row] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= low[:, row] >> np.uint32(32 - shift)
    return words


def _unpack_width(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(-1, width, LANES)
    grid = np.empty((len(words), 32, LANES), np.uint32)
    for row in range(32):
        word, shift = divmod(row * width, 32)
        value = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            value |= words[:, word + 1] << np.uint32(32 - shift)
        grid[:, row] = value & np.uint32((1 << width) - 1)
    return grid.reshape(-1, BLOCK)


def unpack(data: bytes, heads: np.ndarray, offset: int = 0) -> np.ndarray:
    """The values of whole blocks; ``data`` begins at byte ``offset`` of the file that the starts count from."""
    grid = np.zeros((len(heads), BLOCK), np.uint32)
    raw = np.frombuffer(data, np.uint8)
    starts = heads["start"].astype(np.int64) - offset
    width = heads["width"].astype(np.int64)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        size = int(w) * BLOCK // 8
        words = np.stack([raw[s : s + size] for s in starts[same]]).view("<u4")
        grid[same] = _unpack_width(words, int(w))
    patched = np.flatnonzero(heads["exceptions"])
    for i in patched:
        begin = starts[i] + width[i] * BLOCK // 8
        found = raw[begin : begin + int(heads["exceptions"][i]) * EXCEPTION.itemsize].view(EXCEPTION)
        grid[i, found["position"]] |= found["high"] << np.uint32(width[i])
    return (grid + heads["least"][:, None].astype(np.uint32)).reshape(-1)
