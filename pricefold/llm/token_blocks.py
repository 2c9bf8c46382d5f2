"""Integers packed in patched frame-of-reference blocks.

A block holds up to 1,024 values. Each is stored as its distance from the
block's minimum, in as many bits as 90% of the distances need; the rest keep
their low bits there and their high bits in an exception list. Block layout,
little-endian: minimum (4 bytes), count - 1 (2), bits a value (1), 0 (1), number
of exceptions (2), packed values, exception positions (2 each), high bits (4 each).
"""

import numpy as np

BLOCK_VALUES = 1024
COMMON_SHARE = 90
_HEAD = np.dtype([("least", "<u4"), ("last", "<u2"), ("bits", "u1"), ("zero", "u1"), ("exceptions", "<u2")])


def _pack(values: np.ndarray, bits: int) -> np.ndarray:
    """The low ``bits`` of each value of each row, one row of bytes for each."""
    if not bits:
        return np.zeros((len(values), 0), np.uint8)
    octets = values.astype(">u4")[..., None].view(np.uint8)
    return np.packbits(np.unpackbits(octets, axis=2)[..., 32 - bits :].reshape(len(values), -1), axis=1)


def _unpack(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    if not bits:
        return np.zeros(count, np.uint32)
    flags = np.zeros((count, 32), np.uint8)
    flags[:, 32 - bits :] = np.unpackbits(packed)[: count * bits].reshape(count, bits)
    return np.packbits(flags, axis=1).view(">u4")[:, 0].astype(np.uint32)


def pack_blocks(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``values`` (unsigned 32-bit) as blocks, and the byte where each begins."""
    values = np.asarray(values, np.uint32)
    if not len(values):
        return b"", np.zeros(0, np.int64)
    n_blocks = -(-len(values) // BLOCK_VALUES)
    padded = np.concatenate([values, np.full(n_blocks * BLOCK_VALUES - len(values), values[-1], np.uint32)])
    rows = padded.reshape(n_blocks, BLOCK_VALUES)
    least = rows.min(axis=1)
    rows = rows - least[:, None]
    common = np.percentile(rows, COMMON_SHARE, axis=1, method="higher")
    widths = np.frexp(common.astype(np.float64))[1]
    packed = [b""] * n_blocks
    for bits in np.unique(widths):
        same = np.flatnonzero(widths == bits)
        for i, row in zip(same, _pack(rows[same], int(bits)), strict=True):
            packed[i] = row.tobytes()
    blocks = []
    for i, bits in enumerate(widths):
        count = min(BLOCK_VALUES, len(values) - i * BLOCK_VALUES)
        high = rows[i, :count] >> np.uint32(bits) if bits < 32 else np.zeros(count, np.uint32)
        at = np.flatnonzero(high)
        head = np.array([(least[i], count - 1, bits, 0, len(at))], _HEAD)
        body = packed[i][: -(-count * int(bits) // 8)]
        blocks.append(head.tobytes() + body + at.astype("<u2").tobytes() + high[at].astype("<u4").tobytes())
    return b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])])


def unpack_block(data: bytes, start: int) -> np.ndarray:
    """The values of the block that begins at byte ``start``."""
    head = np.frombuffer(data, _HEAD, 1, start)[0]
    count, bits, exceptions = int(head["last"]) + 1, int(head["bits"]), int(head["exceptions"])
    at = start + _HEAD.itemsize
    size = -(-count * bits // 8)
    values = _unpack(np.frombuffer(data, np.uint8, size, at), bits, count)
    if exceptions:
        where = np.frombuffer(data, "<u2", exceptions, at + size)
        high = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
        values[where] |= high << np.uint32(bits)
    return values + head["least"]


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """All values of ``pack_blocks``'s result."""
    return np.concatenate([unpack_block(data, int(s)) for s in starts]) if len(starts) else np.zeros(0, np.uint32)
