"""Deterministic per-client values derived from the MD5 hash of the client key.

A client's delays depend only on the key, so any day can be recomputed from the feeds without
persisting state between runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, reverse, shiftleft, shiftright

from watchbook.policy import BYTE_ORDERS, DEFAULT_POLICY, Policy

# Salts prepended to the key before hashing, and the bucket count for delisting sampling.
PROMOTION_DELAY_SALT = "pay:"
DELISTING_CHOICE_SALT = "radp:"
DELISTING_DELAY_SALT = "radd:"
DELISTING_BUCKETS = 10000

# A digest overflows Spark's numeric types, so it is split into byte-aligned words:
# (position of the first hex digit, number of hex digits).
_DIGEST_SLICES = ((1, 4), (5, 14), (19, 14))
_LOW_NIBBLE_MASK = 0x0F0F0F0F0F0F0F
_MAX_MODULUS = 2**30


def hash_bucket(
    key: Column | str, salt: str, modulus: int, byte_order: str = "big"
) -> Column:
    """Return the MD5 of ``salt + key``, read as an unsigned 128-bit integer, modulo ``modulus``."""
    if not 1 <= modulus <= _MAX_MODULUS:
        raise ValueError(f"modulus must lie between 1 and {_MAX_MODULUS}: {modulus}")
    if byte_order not in BYTE_ORDERS:
        raise ValueError(f"byte_order must be one of {BYTE_ORDERS}: {byte_order!r}")

    hex_digest = md5(concat(lit(salt), key))
    if byte_order == "little":
        hex_digest = reverse(hex_digest)
    terms = []
    for position, length in _DIGEST_SLICES:
        word = conv(hex_digest.substr(position, length), 16, 10).cast("bigint")
        if byte_order == "little":
            word = _swap_nibbles(word)
        terms.append(word % modulus * pow(16, 33 - position - length, modulus))
    return (sum(terms[1:], terms[0]) % modulus).cast("int")


def _swap_nibbles(word: Column) -> Column:
    """Swap the nibbles of each byte to restore their order after reversing the hex digest."""
    low = word.bitwiseAND(_LOW_NIBBLE_MASK)
    high = shiftright(word, 4).bitwiseAND(_LOW_NIBBLE_MASK)
    return shiftleft(low, 4).bitwiseOR(high)


def _hash_delay_days(
    key: Column | str, salt: str, bounds: tuple[int, int], byte_order: str
) -> Column:
    min_days, max_days = bounds
    return hash_bucket(key, salt, max_days - min_days + 1, byte_order) + min_days


def promotion_delay(key: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the number of days from a client's watch event to its promotion."""
    return _hash_delay_days(
        key, PROMOTION_DELAY_SALT, policy.promotion_delay, policy.byte_order
    )


def delisting_delay(key: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the number of days from listing to delisting, assuming the client is delisted."""
    return _hash_delay_days(
        key, DELISTING_DELAY_SALT, policy.delisting_delay, policy.byte_order
    )


def delisting_bucket(key: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the hash bucket used to deterministically sample clients for delisting."""
    return hash_bucket(key, DELISTING_CHOICE_SALT, DELISTING_BUCKETS, policy.byte_order)


def is_delisted_bucket(bucket: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether the clients in a hash bucket are selected for delisting."""
    return bucket / DELISTING_BUCKETS < policy.delisting_rate


def will_delist(key: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether the client is selected for delisting."""
    return is_delisted_bucket(delisting_bucket(key, policy), policy)
