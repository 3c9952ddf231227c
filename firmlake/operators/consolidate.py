"""Generic operators that merge overlapping sources into one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.sources.tables import ORDER_COL


def first_non_null_by_key(df: DataFrame, key: str, order: str = ORDER_COL,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``; each column takes its first non-NULL value in ``order``.

    Columns are chosen independently, so one output row can mix input rows.
    Empty text is a value.  A NULL key forms its own group.  The ordering
    column is made NULL where the value is NULL, so ``min_by`` skips those rows.
    ``min_by`` aggregates partially on the map side, so a key holding a large
    share of the rows is reduced before the shuffle.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in (key, order)]
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    return df.groupBy(key).agg(*aggs)


def first_value_states(df: DataFrame, key: str, edition: int, order: str = ORDER_COL,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """What of ``df`` must be kept to find the first non-NULL values again once further rows arrive.

    One row per ``key`` with, per column, its first non-NULL value and that value's place.
    Rows of a lower ``edition`` come before those of a higher one.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in (key, order)]
    place = [F.lit(edition).alias("edition"), F.col(order).alias("at")]
    return df.groupBy(key).agg(*[F.min(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("value")))).alias(c) for c in cols])


def merge_first_values(states: Sequence[DataFrame], key: str) -> DataFrame:
    """The states of several editions as one, without reading their rows again."""
    out = states[0]
    for state in states[1:]:
        out = out.unionByName(state)
    return out.groupBy(key).agg(*[F.min(c).alias(c) for c in out.columns if c != key])


def first_values(states: DataFrame, key: str) -> DataFrame:
    """What :func:`first_non_null_by_key` returns for all rows that went into ``states``."""
    return states.select(key, *[F.col(c)["value"].alias(c) for c in states.columns if c != key])


def union_ranked(frames: Sequence[DataFrame], order: str = ORDER_COL, rank_col: str = "_source_rank") -> DataFrame:
    """UNION ALL where list position sets priority: the order becomes (rank, order)."""
    ranked = [f.withColumn(order, F.struct(F.lit(i).alias("rank"), F.col(order).alias("pos")))
              for i, f in enumerate(frames)]
    out = ranked[0]
    for f in ranked[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop NULL and empty keys; values are not trimmed (``' '`` stays)."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def key_universe(sources: Sequence[DataFrame], key: str = "siret") -> DataFrame:
    """Distinct non-blank keys found in any source."""
    out = None
    for s in sources:
        k = s.select(key)
        out = k if out is None else out.unionByName(k)
    return drop_blank_keys(out, key).distinct()


def survive(df: DataFrame, rules: Mapping[str, Sequence[Column | str]]) -> DataFrame:
    """Per output field, the first non-NULL input in priority order.

    All rules read the input columns as they were, so an output that overwrites
    an input does not feed another rule.
    """
    exprs = {out: F.coalesce(*[F.col(c) if isinstance(c, str) else c for c in inputs])
             for out, inputs in rules.items()}
    return df.withColumns(exprs)


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join a lookup table without a broadcast hint, so that Spark's own size check decides.

    The planner broadcasts a side whose estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution turns a
    sort-merge join into a broadcast once the measured shuffle output of the
    lookup is under its threshold; anything larger stays a sort-merge join.
    """
    return df.join(lookup, on, how)
