"""A range coder for token ids, driven by adaptive predictions of order 0 to 2.

Ids are cut into blocks that start from nothing but the record's table of id frequencies, so each can be decoded and
checked alone. All blocks of a record are coded in step, as lanes of the same array operations.

Per block, two tables remember which id followed the last two ids and the last one, and how often in a row each was
right. These confidences select counters, which weigh the order-2 id, the order-1 id and the order-0 frequencies
against each other. The weights share out the coder's range; an id that neither table expects takes its share of
the order-0 part.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids of a block, and the precision of the order-0 table.
BLOCK_IDS, SHARE_BITS = 1024, 20
#: Slots of the order-2 and order-1 tables of a block, as powers of two.
SLOT_BITS = (10, 10)
MAGIC = b"IDR1"

LOW_HALF, FULL = np.uint64(0xFFFFFFFF), np.uint64(1 << 32)
NONE = 0xFFFFF  # stands for an empty slot; ids are smaller


class Lanes:
    """The model and coder state of all blocks of a record."""

    def __init__(self, shares: np.ndarray, lanes: int):
        self.shares = shares.astype(np.uint64)
        self.below = (np.cumsum(shares) - shares).astype(np.uint64)
        self.tables = [np.full(lanes << bits, NONE, np.int32) for bits in SLOT_BITS]
        self.first = [np.arange(lanes) << bits for bits in SLOT_BITS]
        self.counts = np.tile(np.array([1, 1, 2], np.int64), lanes * 16)
        self.states = np.arange(lanes) * 48
        self.last = np.zeros((2, lanes), np.int64)
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def keep(self, n: int) -> None:
        """Go on with the first ``n`` lanes; the others have ended."""
        if n < len(self.low):
            self.first, self.states = [x[:n] for x in self.first], self.states[:n]
            self.last, self.low, self.range = self.last[:, :n], self.low[:n], self.range[:n]

    def predict(self) -> None:
        """Look up what orders 2 and 1 expect, and the weights of the three sources."""
        one, two = self.last
        self.slots = [self.first[0] + ((one * 40503 + two * 30011 >> 3) & ((1 << SLOT_BITS[0]) - 1)),
                      self.first[1] + ((one * 40503 >> 3) & ((1 << SLOT_BITS[1]) - 1))]
        seen = [t[s] for t, s in zip(self.tables, self.slots)]
        self.expected = [x & NONE for x in seen]
        self.trust = [x >> 20 for x in seen]
        self.at = self.states + (self.trust[0] * 4 + self.trust[1]) * 3
        self.weights = [self.counts[self.at + k] for k in range(3)]

    def learn(self, ids: np.ndarray, source: np.ndarray) -> None:
        self.counts[self.at + source] += 2
        for table, slots, expected, trust in zip(self.tables, self.slots, self.expected, self.trust):
            table[slots] = ids | np.where(expected == ids, np.minimum(trust + 1, 3), 0) << 20
        self.last = np.stack([ids, self.last[0]])

    def weigh(self, source: np.ndarray) -> None:
        """Narrow the range to the source's part."""
        a, b, c = self.weights
        part = self.range // (a + b + c).astype(np.uint64)
        self.low = self.low + part * np.where(source == 0, 0, np.where(source == 1, a, a + b)).astype(np.uint64)
        self.range = part * np.where(source == 0, a, np.where(source == 1, b, c)).astype(np.uint64)

    def share(self, ids: np.ndarray, lanes: np.ndarray) -> None:
        """Narrow the range of some lanes to their ids' order-0 shares."""
        part = self.range[lanes] >> np.uint64(SHARE_BITS)
        self.low[lanes] += part * self.below[ids]
        self.range[lanes] = part * self.shares[ids]

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Lanes whose range has become small, and the 32 bits that each of them is done with.

        A small range that crosses a multiple of 2^32 is cut there, so no later carry can change those bits.
        """
        lanes = np.flatnonzero(self.range < FULL)
        low = self.low[lanes]
        self.range[lanes] = np.minimum(self.range[lanes], FULL - (low & LOW_HALF)) << np.uint64(32)
        self.low[lanes] = low << np.uint64(32)
        return lanes, low >> np.uint64(32)


def encode_ids(ids: np.ndarray) -> bytes:
    """One record: magic, id count, order-0 table, each block's size and checksum, then the blocks."""
    ids = np.ascontiguousarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 19:
        raise ValueError("ids must lie between 0 and 524287")
    counts = np.bincount(ids, minlength=1)
    shares = np.where(counts > 0, np.maximum(counts * ((1 << SHARE_BITS) - np.count_nonzero(counts)) // max(len(ids), 1), 0) + 1, 0)
    shares[np.argmax(shares)] += (1 << SHARE_BITS) - shares.sum()
    lanes = -(-len(ids) // BLOCK_IDS)
    sizes = np.minimum(BLOCK_IDS, len(ids) - np.arange(lanes) * BLOCK_IDS)
    flat = np.zeros(lanes * BLOCK_IDS, np.int64)
    flat[: len(ids)] = ids
    grid = np.ascontiguousarray(flat.reshape(lanes, BLOCK_IDS).T)
    out, filled = np.zeros((lanes, 2 * BLOCK_IDS + 2), "<u4"), np.zeros(lanes, np.int64)
    state = Lanes(shares, lanes)

    def write(lane: np.ndarray, words: np.ndarray) -> None:
        out[lane, filled[lane]] = words
        filled[lane] += 1

    def finish(lane: slice) -> None:
        at = np.arange(lanes)[lane]
        write(at, state.low[lane] >> np.uint64(32))
        write(at, state.low[lane] & LOW_HALF)

    for step in range(BLOCK_IDS if lanes else 0):
        if step == sizes[-1]:  # only the last block can be shorter
            finish(slice(lanes - 1, lanes))
            state.keep(lanes - 1)
        now = grid[step, : len(state.low)]
        if not len(now):
            break
        state.predict()
        source = np.where(now == state.expected[0], 0, np.where(now == state.expected[1], 1, 2))
        state.weigh(source)
        write(*state.settle())
        new = np.flatnonzero(source == 2)
        state.share(now[new], new)
        write(*state.settle())
        state.learn(now, source)
    finish(slice(0, len(state.low)))
    sums = [zlib.crc32(block.astype("<u4").tobytes()) for block in np.split(ids, np.arange(BLOCK_IDS, len(ids), BLOCK_IDS))] if lanes else []
    known = np.flatnonzero(shares)
    table = zlib.compress(np.diff(known, prepend=0).astype("<u4").tobytes() + shares[known].astype("<u4").tobytes())
    words = out[np.arange(out.shape[1]) < filled[:, None]]
    return b"".join([MAGIC, struct.pack("<III", len(ids), len(known), len(table)), table, filled.astype("<u4").tobytes(),
                     np.array(sums, "<u4").tobytes(), words.tobytes()])


def decode_ids(record: bytes) -> np.ndarray:
    """The ids of a record. Raises ``ValueError`` if it is damaged."""
    if record[:4] != MAGIC:
        raise ValueError("not a record of token ids")
    n, n_known, n_table = struct.unpack_from("<III", record, 4)
    table = np.frombuffer(zlib.decompress(record[16 : 16 + n_table]), "<u4").astype(np.int64)
    shares = np.zeros(int(table[:n_known].sum()) + 1, np.int64)
    shares[np.cumsum(table[:n_known])] = table[n_known:]
    lanes = -(-n // BLOCK_IDS)
    filled, sums = np.frombuffer(record, "<u4", 2 * lanes, 16 + n_table).reshape(2, lanes).astype(np.int64)
    words = np.append(np.frombuffer(record, "<u4", -1, 16 + n_table + 8 * lanes), [0, 0]).astype(np.uint64)
    if filled.sum() != len(words) - 2:
        raise ValueError("a record of token ids is cut short")
    read = np.cumsum(filled) - filled
    code = (words[read] << np.uint64(32)) | words[read + 1]
    read = read + 2
    state, grid = Lanes(shares, lanes), np.zeros((BLOCK_IDS, lanes), np.int64)
    id_of = np.repeat(np.arange(len(shares)), shares)

    def refill(lane: np.ndarray, _: np.ndarray) -> None:
        code[lane] = (code[lane] << np.uint64(32)) | words[np.minimum(read[lane], len(words) - 1)]
        read[lane] += 1

    for step in range(BLOCK_IDS if lanes else 0):
        if step == n - (lanes - 1) * BLOCK_IDS:
            state.keep(lanes - 1)
            code, read = code[: lanes - 1], read[: lanes - 1]
        if not len(code):
            break
        state.predict()
        a, b, c = state.weights
        place = (code - state.low) // (state.range // (a + b + c).astype(np.uint64))
        source = (place >= a.astype(np.uint64)).astype(np.int64) + (place >= (a + b).astype(np.uint64))
        now = np.where(source == 0, state.expected[0], state.expected[1]).astype(np.int64)
        state.weigh(source)
        refill(*state.settle())
        new = np.flatnonzero(source == 2)
        place = (code[new] - state.low[new]) // (state.range[new] >> np.uint64(SHARE_BITS))
        now[new] = id_of[np.minimum(place, np.uint64(len(id_of) - 1)).astype(np.int64)]
        now = np.minimum(now, len(shares) - 1)  # damaged blocks give wrong ids here, which the checksum finds
        state.share(now[new], new)
        refill(*state.settle())
        state.learn(now, source)
        grid[step, : len(now)] = now
    ids = grid.T.ravel()[:n]
    for k in range(lanes):
        if zlib.crc32(ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS].astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} of a record of token ids is damaged")
    return ids
