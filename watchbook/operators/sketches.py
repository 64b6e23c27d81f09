"""Sketches for cardinality, quantile, frequency and membership queries without storing every key."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, hll_sketch_estimate, hll_union_agg

from watchbook.operators.feeds import HAS_KEY
from watchbook.schema import KEY, LISTED

# 2^14 registers give a standard error of 0.8% in 16 KiB per day.
_HLL_PRECISION = 14

# A key sets two bits in each word of one block, eight in total. At 24 bits per key, the false
# positive rate is about 0.03%.
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BITS_PER_KEY = 24


def build_daily_client_sketches(df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of client keys per ``file_date``."""
    # Hash the keys first because the sketch ignores empty strings.
    key_hash = f"if({HAS_KEY}, xxhash64({KEY}), NULL)"
    return df.groupBy("file_date").agg(
        expr(f"hll_sketch_agg({key_hash}, {_HLL_PRECISION}) AS sketch")
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct client counts from the sketches.

    Late-arriving rows or reloads can produce several sketches for a day; each key still counts once.
    """
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("file_date"))
    return (
        sketches.groupBy("file_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "file_date",
            hll_sketch_estimate("sketch").alias("n_clients"),
            hll_sketch_estimate(cumulative_sketch).alias("n_known"),
        )
    )


def estimate_listing_age_quantiles(
    consultation: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate monthly quantiles of listing age at lookup time, with rank error ``1 / accuracy``."""
    return (
        consultation.filter(f"statut = '{LISTED}'")
        .selectExpr(
            "trunc(file_date, 'month') AS month",
            "datediff(date_consultation, date_inscription) AS age",
        )
        .filter("age IS NOT NULL")
        .groupBy("month")
        .agg(
            expr("count(*) AS n_lookups"),
            expr(f"percentile_approx(age, array(0.5, 0.9, 0.99), {accuracy}) AS ages"),
        )
        .selectExpr(
            "month", "n_lookups", "ages[0] AS p50", "ages[1] AS p90", "ages[2] AS p99"
        )
    )


def find_heavy_hitters(consultation: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of keyed lookups, with exact counts.

    A frequent-items pass finds at most ``2 / min_share`` candidates with no false negatives, and a
    second pass counts only those. Neither pass shuffles the full set of keys.
    """
    keys = consultation.filter(HAS_KEY).select(KEY)
    candidates = (
        keys.freqItems([KEY], min_share / 2)
        .toDF("suspects")
        .selectExpr("explode(suspects) AS suspect")
    )
    return (
        keys.join(broadcast(candidates), expr(f"{KEY} = suspect"), "left")
        .groupBy(expr(f"suspect AS {KEY}"))
        .agg(expr("count(*) AS n_lookups"))
        .selectExpr("*", "sum(n_lookups) OVER () AS n_all")
        .filter(f"{HAS_KEY} AND n_lookups >= {min_share} * n_all")
        .drop("n_all")
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter over client keys, stored as a table with one row per block.

    The filter grows with the number of clients, so it is built with an aggregation and probed with
    a join. No single node has to hold the whole filter.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, df: DataFrame) -> KeyBloomFilter:
        """Build a filter from the keys in ``df``, sized by their approximate distinct count."""
        keys = df.filter(HAS_KEY).select(KEY)
        n_keys = keys.selectExpr(f"approx_count_distinct({KEY})").first()[0]
        n_blocks = max(1, math.ceil(n_keys * _BITS_PER_KEY / (64 * len(_WORD_COLUMNS))))
        blocks = (
            cls._locate(keys, n_blocks)
            .groupBy("block")
            .agg(*[expr(f"bit_or(bits_in_{word}) AS {word}") for word in _WORD_COLUMNS])
            .selectExpr("*", f"{n_blocks}L AS n_blocks")
        )
        return cls(blocks, n_blocks)

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> KeyBloomFilter:
        """Load a filter from its stored ``blocks``."""
        first_block = blocks.select("n_blocks").first()
        return cls(blocks, first_block["n_blocks"] if first_block else 1)

    def screen(self, df: DataFrame) -> DataFrame:
        """Return each distinct key in ``df`` with a ``maybe_known`` flag (no false negatives)."""
        all_bits_set = " AND ".join(
            f"({word} & bits_in_{word}) = bits_in_{word}" for word in _WORD_COLUMNS
        )
        return (
            self._locate(df.filter(HAS_KEY).select(KEY).distinct(), self.n_blocks)
            .join(self.blocks, "block", "left")
            .selectExpr(KEY, f"({all_bits_set}) IS TRUE AS maybe_known")
        )

    @staticmethod
    def _locate(keys: DataFrame, n_blocks: int) -> DataFrame:
        def bitmask_sql(hash_index: int) -> str:
            return f"shiftleft(1L, int(shiftright(bit_choices, {6 * hash_index}) & 63))"

        return keys.selectExpr(
            KEY, f"xxhash64('bits', {KEY}) AS bit_choices"
        ).selectExpr(
            KEY,
            f"pmod(xxhash64('block', {KEY}), {n_blocks}) AS block",
            *[
                f"{bitmask_sql(2 * i)} | {bitmask_sql(2 * i + 1)} AS bits_in_{word}"
                for i, word in enumerate(_WORD_COLUMNS)
            ],
        )
