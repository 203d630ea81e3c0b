"""Hash-based pseudo-random values and row fingerprints that are independent of file layout."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def shuffle_key(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random 64-bit integer for the given seed and keys."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(shuffle_key(seed, *keys), 12) + 0.5) / float(2**52)


def fingerprint(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a 128-bit fingerprint of the given columns as two 64-bit hashes."""
    # Spark's hash functions skip nulls, so (null, 1) and (1, null) would otherwise collide.
    hash_inputs = [*columns, *(isnull(name) for name in columns)]
    return shuffle_key(1, *hash_inputs), shuffle_key(2, *hash_inputs)
