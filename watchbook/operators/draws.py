"""Deterministic key assignment and sampling. Hashing replaces an RNG, so row order is irrelevant."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import dense_rank, expr

from watchbook.functions.keys import pseudonym
from watchbook.operators.feeds import HAS_KEY
from watchbook.operators.frames import union_all
from watchbook.operators.skew import top_n_per_group, prefilter_by_keys
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import KEY
from watchbook.workspace import materialize

DEFAULT_SEED = 42


def assign_keys(
    df: DataFrame,
    id_column: str,
    existing: DataFrame,
    seed: int = DEFAULT_SEED,
    key_from: Callable[[Column], Column] = pseudonym,
) -> DataFrame:
    """Generate a unique key for each row with a null key, and flag those rows as ``assigned``.

    Candidate keys are derived from the seed, the row's unique ID and the attempt number. A row is
    retried only if its candidate collides with a key in ``df`` or ``existing``, one assigned
    earlier, or the candidate of a row with a smaller ID. Anyone who knows the seed can recompute
    the keys, so keep the production seed secret.
    """
    used_keys = union_all(source.select(KEY) for source in (df, existing)).filter(
        HAS_KEY
    )
    resolved = [df.filter(HAS_KEY).selectExpr("*", "false AS assigned")]
    pending = df.filter(f"{KEY} IS NULL")
    for attempt in count():
        hash_input = expr(f"concat_ws(':', {seed}, {attempt}, {id_column})")
        candidates = pending.withColumn(KEY, key_from(hash_input))
        key_sources = [
            candidates.selectExpr(KEY, f"{id_column} AS _claimant"),
            prefilter_by_keys(used_keys, candidates, [KEY]),
        ]
        key_owners = (
            union_all(key_sources)
            .groupBy(KEY)
            .agg(expr("if(bool_or(_claimant IS NULL), NULL, min(_claimant)) AS _owner"))
            .filter("_owner IS NOT NULL")
        )
        attempt_result = materialize(
            candidates.join(key_owners, KEY, "left").selectExpr(
                *df.columns, f"_owner <=> {id_column} AS assigned"
            )
        )
        resolved.append(attempt_result.filter("assigned"))
        pending = attempt_result.filter("NOT assigned").drop("assigned")
        if pending.count() == 0:
            return union_all(resolved)
        used_keys = used_keys.unionByName(resolved[-1].select(KEY))


def sample_lookups(
    known_clients: DataFrame,
    candidate_clients: DataFrame,
    lookup_date: date,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a day's control lookups: known keys with replacement, then new keys without.

    Sorting a pool's distinct keys by hash gives an unbiased permutation. Each known-key draw picks
    a position in the full pool, and the distinct positions picked are mapped to the first keys of
    the permutation. This is statistically equivalent to sampling with replacement, but avoids
    assigning row numbers to the whole pool.
    """
    n_samples = policy.daily_lookups
    n_known_samples = int(n_samples * policy.known_share)
    salt = f"{seed}L, DATE '{lookup_date}'"
    key_sources = [
        known_clients.selectExpr(KEY, "true AS seen"),
        candidate_clients.selectExpr(KEY, "false AS seen"),
    ]
    pools = (
        union_all(key_sources)
        .filter(HAS_KEY)
        .groupBy(KEY)
        .agg(expr("if(bool_or(seen), 'known', 'new') AS origin"))
        .selectExpr("*", f"xxhash64({salt}, {KEY}) AS shuffled")
    )
    ranked_keys = top_n_per_group(
        pools, ["origin"], ["shuffled", KEY], n_samples, "turn"
    )

    is_known_sample = f"pool_size > 0 AND draw_no <= {n_known_samples}"
    samples = (
        pools.selectExpr("count_if(origin = 'known') AS pool_size")
        .selectExpr("pool_size", f"explode(sequence(1, {n_samples})) AS draw_no")
        .selectExpr(
            "draw_no",
            f"if({is_known_sample}, 'known', 'new') AS origin",
            f"if({is_known_sample}, pmod(xxhash64({salt}, draw_no), pool_size), draw_no) AS position",
        )
        .withColumn(
            "turn", dense_rank().over(Window.partitionBy("origin").orderBy("position"))
        )
    )
    return samples.join(ranked_keys, ["origin", "turn"]).selectExpr(
        "draw_no", "origin", KEY, f"DATE '{lookup_date}' AS date_consultation"
    )
