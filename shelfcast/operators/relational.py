"""Filters, projections, renames and lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it holds at most this many rows; larger
# ones are joined by shuffling both sides on the join keys.
BROADCAST_MAX_ROWS = 2_000_000

# How many rows a task gets on average where it groups or sorts whole series.
ROWS_PER_TASK = 500_000


def where_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches, a NULL value keeps nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; names the table lacks are ignored."""
    return df.drop(*list(names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; names the table lacks are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it is proven to hold at most ``max_rows`` rows.

    The proof is a row count of the (small, usually footer-only) input.  A
    larger table is returned unmarked, so the join falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Hash-partition ``df``, of at most ``rows`` rows, by ``keys`` into tasks of bounded memory.

    Narrow rows shrink so much in a shuffle that adaptive execution would join
    many millions of them into one task.  So the number of tasks follows the
    number of rows; only small inputs are left to the session's settings.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def nested_rows(df: DataFrame, keys: Sequence[str], within: str, output: str, spread: bool = True) -> DataFrame:
    """One row per ``keys``: ``output`` maps each value of ``within`` to the rows (structs of the other columns) it has.

    NULLs in ``within`` equal nothing, so their rows are left out.  Without
    ``spread`` the rows are already partitioned by ``keys``.
    """
    others = [c for c in df.columns if c not in (*keys, within)]
    rows = df.where(F.col(within).isNotNull())
    return ((rows.repartition(*keys) if spread else rows)
            .groupBy(*keys, within).agg(F.collect_list(F.struct(*others)).alias("_rows"))
            .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(within, "_rows"))).alias(output)))


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left",
           broadcast_dim: bool = False) -> DataFrame:
    """Join dimension attributes onto each fact row by equal keys.

    Keys are not checked for uniqueness: a key present k times in ``dim``
    yields k copies of the fact row.  With ``broadcast_dim`` the dimension is
    broadcast behind a size check; otherwise Spark chooses the strategy.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = bounded_broadcast(dim) if broadcast_dim else dim
    return fact.join(right, keys, how)


def attach_group_stat(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a table to a per-key aggregate of itself; rows with NULL keys drop out.

    The aggregate has one row per key, so it is hashed and the table needs no sort.
    """
    return df.join(stats.hint("shuffle_hash"), list(keys), "inner")


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending ``order``, NULLs first (a top-k, not a full sort)."""
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    return df.orderBy(*cols).limit(n)
