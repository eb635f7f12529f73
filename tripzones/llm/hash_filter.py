"""A bit filter of fixed size that tells tasks which hashes are worth sending on."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** 27 bits: 16 MB, however many hashes go in.
_BITS = 27


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Bits set for the hashes (long) in `column`. It is built on the cluster and never exceeds 16 MB."""
    place = F.shiftrightunsigned(column, 64 - _BITS) + 1
    blocks = (
        hashes.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros((1 << _BITS) // 8, np.uint8)
    for block, own in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist(), strict=True):
        bits[(block - 1) * 4096 : block * 4096] = np.frombuffer(own, np.uint8)
    return bits


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that went in, and for few others."""
    place = hashes >> np.uint64(64 - _BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
