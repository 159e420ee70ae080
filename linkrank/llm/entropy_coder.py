"""Range asymmetric numeral system with static frequencies, interleaved over many lanes.

Ids are dealt to the lanes in turn, and all lanes take a step at once in numpy.  Every
``CHECKPOINT`` steps the states of the lanes are kept, so that decoding can begin there.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

#: Frequencies add up to 2**SCALE; states stay between 2**31 and 2**63.
SCALE, LOW = np.uint64(20), np.uint64(2**31)
LANES, CHECKPOINT = 1024, 512
HALF = np.uint64(32)


class Coded(NamedTuple):
    size: int
    states: bytes  # of all lanes at each checkpoint
    places: bytes  # words read before each checkpoint
    words: bytes
    crc32: int


class Frequencies:
    """Scaled frequencies of ids; every id that occurs gets at least one slot."""

    def __init__(self, counts: dict[int, int]):
        ids = np.array(sorted(counts), np.int64)
        n = np.array([counts[i] for i in ids.tolist()], float)
        room = (1 << int(SCALE)) - len(ids)
        share = np.floor(n / max(n.sum(), 1) * room).astype(np.int64) + 1
        if len(ids):
            share[n.argmax()] += (1 << int(SCALE)) - share.sum()
        self.count = np.zeros(int(ids.max()) + 1 if len(ids) else 0, np.uint64)
        self.count[ids] = share
        self.before = np.cumsum(self.count) - self.count
        self.id_at = np.repeat(ids, share)
        self.common = int(ids[n.argmax()]) if len(ids) else 0

    def encode(self, ids: np.ndarray) -> Coded:
        steps = -(-len(ids) // LANES)
        rows = np.full(steps * LANES, self.common, np.int64)
        rows[: len(ids)] = ids
        rows = rows.reshape(steps, LANES)
        x, words, states, left = np.full(LANES, LOW), [], [], []
        total = 0
        for t in range(steps - 1, -1, -1):
            f = self.count[rows[t]]
            full = x >= f << (np.uint64(63) - SCALE)
            words.append(x[full].astype("<u4"))
            total += len(words[-1])
            x = np.where(full, x >> HALF, x)
            whole = x // f
            x = (whole << SCALE) + (x - whole * f) + self.before[rows[t]]
            if t % CHECKPOINT == 0:
                states.append(x)
                left.append(total)
        places = total - np.array(left[::-1], "<i8")
        body = np.concatenate([np.empty(0, "<u4"), *words[::-1]])
        states = np.concatenate([np.empty(0, np.uint64), *states[::-1]]).astype("<u8")
        return Coded(len(ids), states.tobytes(), places.astype("<i8").tobytes(), body.tobytes(), zlib.crc32(ids.astype("<u4").tobytes()))

    def decode_part(self, coded: Coded, part: int) -> np.ndarray:
        """The ids from one checkpoint to the next."""
        x = np.frombuffer(coded.states, "<u8")[part * LANES : (part + 1) * LANES].astype(np.uint64)
        at = int(np.frombuffer(coded.places, "<i8")[part])
        words = np.frombuffer(coded.words, "<u4")
        steps = min(CHECKPOINT, -(-coded.size // LANES) - part * CHECKPOINT)
        out, mask = np.empty((steps, LANES), np.int32), np.uint64((1 << int(SCALE)) - 1)
        for t in range(steps):
            slot = x & mask
            ids = self.id_at[slot.astype(np.int64)]
            out[t] = ids
            x = self.count[ids] * (x >> SCALE) + slot - self.before[ids]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << HALF) | words[at : at + len(low)]
            at += len(low)
        return out.ravel()[: coded.size - part * CHECKPOINT * LANES]

    def decode(self, coded: Coded) -> np.ndarray:
        """All ids; fails if they are not those that were encoded."""
        parts = [self.decode_part(coded, i) for i in range(len(coded.places) // 8)]
        ids = np.concatenate([np.empty(0, np.int32), *parts])
        if zlib.crc32(ids.astype("<u4").tobytes()) != coded.crc32:
            raise ValueError("a block of token ids does not match its checksum")
        return ids
