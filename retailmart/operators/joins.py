"""Lookup joins of a large fact table to a keyed dimension, safe for hot keys.

A dimension is broadcast only after its rows and bytes have been measured and
found under a limit. Above it, the join shuffles on the key, and keys that carry a
large share of the fact rows are salted: their fact rows are spread over
several partitions and the matching dimension row is copied to each, so no
single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.session import ensure_checkpoint_dir, written

# Dimensions up to this many rows are broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
# The same in bytes, measured on the rows as JSON text.
BROADCAST_BYTES = 200_000_000
# Keys holding at least this share of sampled fact rows are salted.
HOT_KEY_SHARE = 0.01
# Number of partitions a hot key's fact rows are spread over.
SALT_BUCKETS = 32
# Sample fraction used only to find hot keys; it never drops joined rows.
HOT_KEY_SAMPLE = 0.01

# Keys that several rows share are broadcast, as bare numbers, up to this many.
SHARED_KEY_LIMIT = 10_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing to the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _key_col(key: str | list[str]):
    return F.col(key) if isinstance(key, str) else F.struct(*[F.col(k) for k in key])


def hot_keys(facts: DataFrame, key: str | list[str], share: float = HOT_KEY_SHARE,
             sample: float = HOT_KEY_SAMPLE, seed: int = 17) -> list:
    """Keys (or key structs) holding at least `share` of a sample of the fact rows.

    At most 1/share keys can qualify, so the list returned to the driver is bounded.
    """
    sampled = facts.select(_key_col(key).alias("_k")).sample(fraction=sample, seed=seed)
    sampled = sampled.where(F.col("_k").isNotNull())
    counts = sampled.groupBy("_k").count()
    stats = counts.agg(F.sum("count").alias("n")).first()
    n = stats["n"] if stats and stats["n"] else 0
    if n == 0:
        return []
    limit = max(1, int(share * n))
    rows = counts.where(F.col("count") >= limit).orderBy(F.desc("count")).limit(int(1 / share) + 1).collect()
    return [r["_k"] for r in rows]


def text_bytes(df: DataFrame) -> int:
    """Bytes of all rows as JSON text."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0


def lookup_join(facts: DataFrame, dim: DataFrame, key: str | list[str],
                broadcast_limit: int = BROADCAST_ROW_LIMIT,
                dim_rows: int | None = None, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Left-join facts to a dimension with at most one row per key.

    The dimension is checkpointed and measured first; a small one is broadcast,
    one with many rows or long values is joined by shuffle with hot fact keys salted.
    """
    if dim_rows is None:
        dim = materialize(dim)
        dim_rows = dim.count()
    if dim_rows <= broadcast_limit and text_bytes(dim) <= broadcast_bytes:
        return facts.join(F.broadcast(dim), on=key, how="left")
    hot = hot_keys(facts, key)
    if not hot:
        return facts.join(dim, on=key, how="left")
    kc = _key_col(key)
    is_hot = F.lit(False)
    for h in hot:
        is_hot = is_hot | kc.eqNullSafe(F.lit(h) if isinstance(key, str) else F.struct(*[F.lit(v) for v in h]))
    # The salt is a hash of the row, not a random number, so a recomputed task
    # sends every row to the same partition as before.
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(SALT_BUCKETS)).cast("int")
    salted_facts = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(F.lit(0)))
    salted_dim = dim.withColumn(
        "_salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).otherwise(F.array(F.lit(0)))),
    )
    keys = [key] if isinstance(key, str) else list(key)
    return salted_facts.join(salted_dim, on=[*keys, "_salt"], how="left").drop("_salt")


def shared_keys(keys: DataFrame) -> DataFrame | None:
    """The values of the number column `_key` that several rows hold, for a broadcast; None if there are too many."""
    shared = written(keys.groupBy("_key").count().where("count > 1").select("_key"), "shared-keys")
    return F.broadcast(shared) if shared.count() <= SHARED_KEY_LIMIT else None


def greatest_per_key(rows: DataFrame, keys: list[str], rank: list[str]) -> DataFrame:
    """One row per key (NULL equal to NULL): the greatest by `rank`, then by the other columns.

    A first pass over the keys alone finds those that several rows share. Only
    rows with such keys are shuffled and compared whole; hashes stand for the
    keys, so a collision costs a comparison and changes nothing. If very many keys
    are shared, all rows are compared. `rows` is read up to three times.
    """
    columns = [*rank, *[c for c in rows.columns if c not in rank and c not in keys]]

    def greatest(some: DataFrame) -> DataFrame:
        best = some.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_best"))
        return best.select(*[F.col(c) if c in keys else F.col("_best")[c].alias(c) for c in rows.columns])

    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    shared = shared_keys(hashed.select("_key"))
    if shared is None:
        return greatest(rows)
    alone = hashed.join(shared, "_key", "left_anti").drop("_key")
    return alone.unionByName(greatest(hashed.join(shared, "_key", "left_semi")))
