"""Join helpers that broadcast small key sets and salt skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from wattloom.session import shuffle_partitions

# At this limit, a broadcast table of 64-bit hashes takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def _with_salt(rows: DataFrame, spread_by: Column | str) -> DataFrame:
    """Add a ``salt`` column with enough buckets to split a key holding a third of the rows into average-sized tasks."""
    return rows.withColumn(
        "salt",
        pmod(xxhash64(spread_by), shuffle_partitions(rows.sparkSession) // 3 + 1),
    )


def prefilter(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str], key_count: int
) -> DataFrame:
    """Return the ``rows`` whose key is in ``filter_keys``, possibly along with all rows of some other keys.

    ``key_count`` is the row count of ``filter_keys``, or an upper bound. If it is within the broadcast limit, the key
    hashes are broadcast, which keeps the broadcast size independent of key length. Otherwise no filter is applied.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    key_hashes = filter_keys.select(xxhash64(*key).alias("wanted_hash"))
    return rows.join(
        broadcast(key_hashes), xxhash64(*key) == col("wanted_hash"), "left_semi"
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table of fixed-width keys if its row count is within the limit.

    The hint does not affect join results; it only avoids shuffling the other side.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, salting the join key to handle skew in ``rows``.

    ``lookup`` must have one row per ``key``, and ``spread_by`` should vary within a key. Each lookup row is replicated
    once per salt value that occurs with its key.
    """
    salted = _with_salt(rows, spread_by)
    replicated_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "salt"], "left").drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    aggregations: Mapping[str, tuple[Callable[..., Column], Column | str]],
    spread_by: str,
) -> DataFrame:
    """Add group-level aggregates to every row, like a window aggregate but without sending a whole group to one task.

    ``aggregations`` maps each output column to a function (``F.sum``, ``F.min`` or ``F.max``) and its input. Groups are
    salted by ``spread_by``, which should vary within a group. The final window sees only one row per key and salt.
    """
    salted = _with_salt(rows, spread_by)
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregations.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "salt"]).drop("salt")
