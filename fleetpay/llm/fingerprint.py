"""Locality-sensitive document fingerprints: similar texts have similar digests.

Every three consecutive bytes are hashed to one of BUCKETS counters. A counter is encoded in two
bits by the quartile of all counters that it falls in, so the digest shows the shape of the
distribution, not its size; a byte for the length goes before it. Two digests are compared by the
steps between their quartiles and between their lengths, up to a bound.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
LENGTH_STEP = 1.1  # the length byte counts powers of this
FAR = 416  # about what two unrelated digests differ by; from here on nothing is in common
# Odd multipliers that spread byte triplets over the upper bits of 32.
SPREAD = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def digest(data: bytes) -> str:
    """The fingerprint in lowercase hex: length, then four buckets in each byte."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    a, m, z = (np.uint32(x) for x in SPREAD)
    mixed = (b[:-2] * a ^ b[1:-1] * m) * z + b[2:] * a if len(b) > 2 else b[:0]
    counts = np.bincount(mixed * z >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4)
    packed = (codes << np.array([6, 4, 2, 0])).sum(1).astype(np.uint8)
    length = min(255, int(math.log(len(data) + 1, LENGTH_STEP)))
    return bytes([length]).hex() + packed.tobytes().hex()


# Steps between the four codes of two bytes; steps of three count double, as opposite quartiles.
_STEPS = np.array([0, 1, 2, 6])
_PAIR = np.array(
    [[sum(_STEPS[abs((x >> s & 3) - (y >> s & 3))] for s in (0, 2, 4, 6)) for y in range(256)] for x in range(256)]
)


def difference(left: str, right: str) -> int:
    x, y = (np.frombuffer(bytes.fromhex(v), np.uint8) for v in (left, right))
    apart = abs(int(x[0]) - int(y[0]))
    return int(_PAIR[x[1:], y[1:]].sum()) + (apart if apart <= 1 else 4 * apart)


@F.arrow_udf(StringType())
def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([digest((t.as_py() or "").encode("utf-8", "replace")) for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array([None if None in p else max(0.0, 1 - difference(*p) / FAR) for p in pairs], pa.float64())


def fingerprint(text: Column) -> Column:
    """The digest of a text column. Null counts as empty; texts under three bytes differ by length only."""
    return _digests(text)


def likeness(left: Column, right: Column) -> Column:
    """From 0 (at least FAR steps apart) to 1 (equal digests) for two digest columns; null if either is."""
    return _likeness(left, right)
