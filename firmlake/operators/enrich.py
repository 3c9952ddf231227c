"""Calling a rate-limited lookup for every key of a table, and resumable runs of it.

:func:`fetch_by_key` spreads the keys over ``partitions`` tasks; each task
calls the caller's ``fetch`` for its keys one after another, spaced so that
all tasks together stay under ``rate`` calls per second.  A 429 answer waits
the digits-only ``Retry-After`` (else a default) and retries, up to a bounded
number of attempts; then the 429 row is kept so the key stays pending.  Every
key yields exactly one raw row, failures included.

:func:`enrich_incrementally` works through the keys still pending in a
response log, in order, fresh keys before previously failed ones, committing
one Parquet append per chunk and stopping at a per-run cap.  Progress is the
log itself: a rerun recomputes what is pending, so it neither loses nor
repeats a settled key.  Spark may rerun a task, so calls are at-least-once;
only one attempt's rows are committed.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.batching import rank_sorted_keys
from firmlake.plans.enrichment import settled_keys
from firmlake.session import checkpoint_dir

RAW_SCHEMA = "key string, http_status int, body string, error string, fetched_at timestamp, attempts int"
LOG_COLUMNS = ["response_id", "key", "run_id", "fetched_at", "http_status", "body", "error"]

# Defaults of the enrichment run: about 6.7 calls per second overall,
# checkpoints every 200 keys, 20 s wait after a 429 without Retry-After.
DEFAULT_RATE = 5 / 0.75
DEFAULT_CHUNK = 200
DEFAULT_RETRY_WAIT = 20.0
MAX_RATE_LIMITED_ATTEMPTS = 5


@dataclass
class Response:
    """What a lookup returns for one key."""
    http_status: int
    body: str | None = None
    error: str | None = None
    retry_after: str | None = None


def fetch_by_key(keys: DataFrame, fetch: Callable[[str], Response], key: str = "siret",
                 rate: float = DEFAULT_RATE, partitions: int = 5, carry: list[str] | None = None,
                 max_rate_limited_attempts: int = MAX_RATE_LIMITED_ATTEMPTS,
                 default_retry_wait: float = DEFAULT_RETRY_WAIT,
                 sleep: Callable[[float], None] = time.sleep,
                 clock: Callable[[], float] = time.monotonic) -> DataFrame:
    """One raw response row per key: ``key, http_status, body, error, fetched_at, attempts``.

    Columns named in ``carry`` are passed through unchanged, so callers need
    no join back to the keys (which could evaluate the calls twice).
    """
    if rate <= 0 or partitions <= 0:
        raise ValueError("rate and partitions must be positive")
    interval = partitions / rate
    carry = list(carry or [])
    fields = {f.name: f.dataType.simpleString() for f in keys.schema.fields}
    schema = RAW_SCHEMA + "".join(f", {c} {fields[c]}" for c in carry)

    columns = ["key", "http_status", "body", "error", "fetched_at", "attempts"] + carry

    # The task function uses only its arguments and standard modules, so
    # executors need nothing of this package to run it.
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime as _dt
        import itertools as _it
        import pandas as _pd
        next_call = clock()
        for pdf in batches:
            out = []
            extra = pdf[carry].itertuples(index=False, name=None) if carry else _it.repeat(())
            for k, more in zip(pdf[key].tolist(), extra):
                attempts = 0
                while True:
                    wait = next_call - clock()
                    if wait > 0:
                        sleep(wait)
                    next_call = max(next_call, clock()) + interval
                    attempts += 1
                    try:
                        r = fetch(k)
                        status, body, error = int(r.http_status), r.body, r.error
                        retry_after = getattr(r, "retry_after", None)
                    except Exception as exc:
                        status, body, error, retry_after = 0, None, f"{type(exc).__name__}: {exc}", None
                    if status == 429 and attempts < max_rate_limited_attempts:
                        digits = retry_after if retry_after and str(retry_after).isdigit() else None
                        sleep(float(int(digits)) if digits else default_retry_wait)
                        continue
                    break
                out.append((k, status, body, error, _dt.datetime.now(_dt.timezone.utc), attempts) + tuple(more))
            yield _pd.DataFrame(out, columns=columns)

    return keys.select(key, *carry).repartition(partitions).mapInPandas(run, schema)


def _log_exists(spark, path: str) -> bool:
    from firmlake.sources.tables import output_exists
    return output_exists(spark, path)


def plan_run(keys: DataFrame, log: DataFrame | None, max_keys: int | None, chunk_size: int,
             key: str = "siret") -> DataFrame:
    """Pending keys of this run with their ``chunk`` number, fresh keys first, then by key."""
    pending = keys.select(key).distinct()
    if log is not None:
        done = settled_keys(log).withColumnRenamed("key", key)
        tried = log.select(F.col("key").alias(key)).distinct().withColumn("_tried", F.lit(1))
        pending = pending.join(done, key, "left_anti").join(tried, key, "left")
    else:
        pending = pending.withColumn("_tried", F.lit(None).cast("int"))
    ordered = pending.select(key, F.concat(F.when(F.col("_tried").isNull(), F.lit("0")).otherwise(F.lit("1")),
                                           F.col(key)).alias("_sort"))
    ranked = rank_sorted_keys(ordered, "_sort")
    if max_keys is not None:
        ranked = ranked.where(F.col("rank") <= max_keys)
    chunk = (F.floor((F.col("rank") - 1) / F.lit(chunk_size)) + 1).cast("int")
    return ranked.select(F.substring(F.col("_sort"), 2, 1 << 20).alias(key), "rank", chunk.alias("chunk"))


def enrich_incrementally(keys: DataFrame, log_dir: str, fetch: Callable[[str], Response], run_id: int,
                         chunk_size: int = DEFAULT_CHUNK, max_keys: int | None = None,
                         rate: float = DEFAULT_RATE, partitions: int = 5, key: str = "siret",
                         **fetch_options) -> int:
    """Fetch pending keys chunk by chunk, appending each chunk to the log; returns keys fetched."""
    spark = keys.sparkSession
    plan_dir = f"{checkpoint_dir(spark).rstrip('/')}/enrichment-plan-{uuid.uuid4().hex}"
    log = spark.read.parquet(log_dir) if _log_exists(spark, log_dir) else None
    # One folder per chunk, so that each chunk's job reads its own keys only.
    plan_run(keys, log, max_keys, chunk_size, key).write.partitionBy("chunk").parquet(plan_dir)
    schema = f"`{key}` string, rank bigint"
    n = spark.read.schema(f"{schema}, chunk int").parquet(plan_dir).count()
    # New responses are numbered after the log's largest id, so ids stay unique
    # however many passes share a run number.
    first_id = (log.agg(F.max("response_id")).first()[0] or 0) if log is not None else 0
    for chunk in range(1, math.ceil(n / chunk_size) + 1):
        part = spark.read.schema(schema).parquet(f"{plan_dir}/chunk={chunk}")
        raw = fetch_by_key(part.select(key, "rank"), fetch, key=key, rate=rate, partitions=partitions,
                           carry=["rank"], **fetch_options)
        rows = raw.select(
            (F.lit(first_id).cast("bigint") + F.col("rank")).alias("response_id"),
            "key", F.lit(run_id).cast("int").alias("run_id"), "fetched_at", "http_status", "body", "error")
        rows.write.mode("append").parquet(log_dir)
    return n
