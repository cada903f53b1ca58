"""Adaptive range coder for token ids.

A chunk of 16-bit ids is cut into blocks of ``BLOCK`` ids.  Each block starts
from a fresh model and carries a checksum, so it can be decoded by itself; all
blocks of a chunk advance together, one id at a time, as the lanes of NumPy
arrays.

Three predictions are mixed for every id.  Order 2 expects the id that last
followed the two ids before it, order 1 the one that last followed the id
before it, and order 0 draws from the chunk's id counts.  How much of the
coding range each order gets adapts per block, by which order was right the
time before.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
SLOTS1, SLOTS2 = 256, 512
RATE = 5
ONE = 1 << 16
LEAST = 64

_U = np.uint64
_S16, _S32, _S48 = _U(16), _U(32), _U(48)
_SMALL = _U(1 << 32)
_MASK32 = _U((1 << 32) - 1)


class ChecksumError(ValueError):
    """A block does not decode to the ids that were written."""


class _Mixer:
    """Predictions and their weights for every lane."""

    def __init__(self, lanes: int):
        self.after1, self.after2 = np.zeros(lanes * SLOTS1, np.uint16), np.zeros(lanes * SLOTS2, np.uint16)
        self.base1, self.base2 = np.arange(lanes) * SLOTS1, np.arange(lanes) * SLOTS2
        self.weight2, self.weight1 = np.full(lanes * 4, ONE // 4, np.int64), np.full(lanes * 4, ONE // 3, np.int64)
        self.base4 = np.arange(lanes) * 4
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.right = np.zeros(lanes, np.int64)

    def predict(self, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids that orders 2 and 1 expect, and the ranges they get of ``ONE``."""
        last = self.last[:lanes]
        self.at1 = self.base1[:lanes] + (last & (SLOTS1 - 1))
        self.at2 = self.base2[:lanes] + ((last * 2477 + self.before[:lanes] * 773) & (SLOTS2 - 1))
        self.mix = self.base4[:lanes] + self.right[:lanes]
        share2 = self.weight2[self.mix]
        self.share2, self.part1 = share2, self.weight1[self.mix]
        share1 = ((ONE - share2) * self.part1) >> 16
        return self.after2[self.at2], self.after1[self.at1], share2, share1

    def learn(self, lanes: int, ids: np.ndarray, by2: np.ndarray, by1: np.ndarray) -> None:
        self.weight2[self.mix] += (np.where(by2, ONE - LEAST * 2, LEAST * 2) - self.share2) >> RATE
        old = self.part1
        self.weight1[self.mix] = np.where(by2, old, old + ((np.where(by1, ONE - LEAST * 2, LEAST * 2) - old) >> RATE))
        self.after2[self.at2] = ids
        self.after1[self.at1] = ids
        self.right[:lanes] = by2 * 2 + by1
        self.before[:lanes] = self.last[:lanes]
        self.last[:lanes] = ids


def _counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of ``ONE``, each at least 1."""
    seen = np.bincount(ids, minlength=ONE)
    used = np.flatnonzero(seen)
    share = 1 + (seen[used] * (ONE - len(used))) // len(ids)
    share[np.argmax(share)] += ONE - share.sum()
    return used.astype(np.uint16), share


def encode(ids: np.ndarray) -> bytes:
    """One chunk of ids (uint16) as bytes."""
    ids = np.ascontiguousarray(ids, np.uint16)
    n = len(ids)
    if not n:
        return struct.pack("<I", 0)
    lanes = -(-n // BLOCK)
    padded = np.zeros(lanes * BLOCK, np.uint16)
    padded[:n] = ids
    steps = np.ascontiguousarray(padded.reshape(lanes, BLOCK).T)
    used, share = _counts(ids)
    share0, start0 = np.zeros(ONE, np.uint64), np.zeros(ONE, np.uint64)
    share0[used], start0[used] = share, np.cumsum(share) - share
    model = _Mixer(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    # Words of all lanes with the same place lie together, where the lanes write at about the same time.
    out, at = np.zeros((3 * BLOCK + 8) * lanes, np.uint16), np.arange(lanes)
    last = n - (lanes - 1) * BLOCK
    for step in range(min(n, BLOCK)):
        active = lanes if step < last else lanes - 1
        now = steps[step, :active]
        expect2, expect1, share2, share1 = model.predict(active)
        by2 = expect2 == now
        by1 = (expect1 == now) & ~by2
        other = ~(by2 | by1)
        both = share2 + share1
        start = np.where(by2, 0, np.where(by1, share2, both)).astype(np.uint64)
        width = np.where(by2, share2, np.where(by1, share1, ONE - both)).astype(np.uint64)
        lo, sp = low[:active], span[:active]
        sp >>= _S16
        lo += sp * start
        sp *= width
        rest = np.flatnonzero(other)
        unit, ids0 = sp[rest] >> _S16, now[rest]
        lo[rest] += unit * start0[ids0]
        sp[rest] = unit * share0[ids0]
        model.learn(active, now, by2, by1)
        check = None
        while True:
            l, s = (lo, sp) if check is None else (lo[check], sp[check])
            settled = ((l ^ (l + s)) >> _S48) == 0
            need = np.flatnonzero(settled | (s < _SMALL))
            if not len(need):
                break
            which = need if check is None else check[need]
            l, s = l[need], np.where(settled[need], s[need], (-l[need]) & _MASK32)
            to = at[which]
            out[to] = l >> _S48
            at[which] = to + lanes
            lo[which], sp[which] = l << _S16, s << _S16
            check = which
    for _ in range(4):
        out[at] = low >> _S48
        low <<= _S16
        at += lanes
    at //= lanes
    sums = [zlib.crc32(padded[i * BLOCK:min(n, (i + 1) * BLOCK)].tobytes()) for i in range(lanes)]
    table = zlib.compress(used.tobytes() + (share - 1).astype(np.uint16).tobytes())
    return b"".join([struct.pack("<III", n, len(used), len(table)), table, at.astype("<u4").tobytes(),
                     np.array(sums, "<u4").tobytes(),
                     out.reshape(-1, lanes)[:at.max()].T[np.arange(at.max()) < at[:, None]].tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The ids of a chunk; :class:`ChecksumError` names the first damaged block."""
    n, = struct.unpack_from("<I", data)
    if not n:
        return np.zeros(0, np.uint16)
    _, used_n, table_n = struct.unpack_from("<III", data)
    table = np.frombuffer(zlib.decompress(data[12:12 + table_n]), np.uint16)
    used, share = table[:used_n], table[used_n:].astype(np.int64) + 1
    by_place = np.repeat(used, share)
    share0, start0 = np.zeros(ONE, np.uint64), np.zeros(ONE, np.uint64)
    share0[used], start0[used] = share, np.cumsum(share) - share
    lanes, at = -(-n // BLOCK), 12 + table_n
    lengths = np.frombuffer(data, "<u4", lanes, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", lanes, at + 4 * lanes)
    # Reading may run a few words past the last block.
    words = np.concatenate([np.frombuffer(data, "<u2", -1, at + 8 * lanes), np.zeros(8, np.uint16)]).astype(np.uint64)
    place = np.cumsum(lengths) - lengths
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << _S16) | words[place]
        place += 1
    model = _Mixer(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    steps = np.zeros((BLOCK, lanes), np.uint16)
    last, end = n - (lanes - 1) * BLOCK, len(words) - 1
    most = _U(ONE - 1)
    for step in range(min(n, BLOCK)):
        active = lanes if step < last else lanes - 1
        expect2, expect1, share2, share1 = model.predict(active)
        lo, sp, co = low[:active], span[:active], code[:active]
        sp >>= _S16
        value = np.minimum((co - lo) // np.maximum(sp, _U(1)), most).astype(np.int64)
        both = share2 + share1
        by2 = value < share2
        by1 = (value < both) & ~by2
        other = value >= both
        now = np.where(by2, expect2, expect1)
        start = np.where(by2, 0, np.where(by1, share2, both)).astype(np.uint64)
        width = np.where(by2, share2, np.where(by1, share1, ONE - both)).astype(np.uint64)
        lo += sp * start
        sp *= width
        rest = np.flatnonzero(other)
        unit = np.maximum(sp[rest] >> _S16, _U(1))
        ids0 = by_place[np.minimum((co[rest] - lo[rest]) // unit, most).astype(np.int64)]
        now[rest] = ids0
        lo[rest] += unit * start0[ids0]
        sp[rest] = unit * share0[ids0]
        model.learn(active, now, by2, by1)
        steps[step, :active] = now
        check = None
        while True:
            l, s = (lo, sp) if check is None else (lo[check], sp[check])
            settled = ((l ^ (l + s)) >> _S48) == 0
            need = np.flatnonzero(settled | (s < _SMALL))
            if not len(need):
                break
            which = need if check is None else check[need]
            l, s = l[need], np.where(settled[need], s[need], (-l[need]) & _MASK32)
            co[which] = (co[which] << _S16) | words[np.minimum(place[which], end)]
            place[which] += 1
            lo[which], sp[which] = l << _S16, s << _S16
            check = which
    ids = np.ascontiguousarray(steps.T).ravel()[:n]
    for i in range(lanes):
        if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK].tobytes()) != sums[i]:
            raise ChecksumError(f"block {i} of {lanes} is damaged")
    return ids
