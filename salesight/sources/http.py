"""Calling remote HTTP services from executors.

Each row of a DataFrame of URLs becomes one GET, made inside the tasks through
``mapInPandas``; the number of partitions bounds how many calls run at once.
A transport (``url -> (status, body)``) and an optional credential are created
inside each task, so neither travels from the driver, and the credential is
appended to the URL only for the call itself: it never reaches a column, a
plan or an error message. Statuses 429 and 5xx are retried with a growing
pause; a rejected credential (401) fails the job at once.
"""

from __future__ import annotations

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RETRY_STATUSES = (429, 500, 502, 503, 504)
REJECTED_CREDENTIAL = 401

Transport = Callable[[str], tuple]

CALL_FIELDS = [
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("error", T.StringType()),
]


class CredentialRejected(RuntimeError):
    """The service refused the credential; the message never contains it."""


def http_transport(timeout_seconds: float = 10.0) -> Transport:
    """A transport for real HTTP: GET the URL, return (status, body text)."""

    def get(url: str) -> tuple:
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return get


def call(transport: Transport, url: str, key: str | None, key_param: str, max_attempts: int, backoff: float) -> tuple:
    """One request with bounded retries: (status, body, attempts, error name)."""
    sep = "&" if "?" in url else "?"
    full = f"{url}{sep}{key_param}={key}" if key else url
    status, body, error = None, None, None
    attempt = 0
    while attempt < max_attempts:
        attempt += 1
        try:
            status, body = transport(full)
            error = None
        except Exception as exc:
            status, body, error = None, None, type(exc).__name__
        if status == REJECTED_CREDENTIAL:
            raise CredentialRejected(f"service rejected the credential for {url}")
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < max_attempts and backoff > 0:
            time.sleep(backoff * attempt)
    return status, body, attempt, error


def fetch(
    requests: DataFrame,
    keep: list[str],
    transport_factory: Callable[[], Transport],
    credential: Callable[[], str | None] | None = None,
    *,
    key_param: str = "appid",
    partitions: int | None = None,
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
    spacing_seconds: float = 0.0,
) -> DataFrame:
    """GETs the ``url`` of every row; returns the ``keep`` columns plus the call's outcome.

    Within a task, ``spacing_seconds`` lie at least between the starts of two rows' calls.
    """
    source = requests.select(*keep, "url") if "url" not in keep else requests.select(*keep)
    columns = [c for c in source.columns]
    schema = T.StructType([*[source.schema[c] for c in columns], *CALL_FIELDS])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        key = credential() if credential else None
        if TaskContext.get().attemptNumber():
            # The lost attempt may have made a call a moment ago.
            time.sleep(spacing_seconds)
        for pdf in batches:
            outcomes = []
            for url in pdf["url"]:
                started = time.monotonic()
                requested_at = pd.Timestamp.now(tz="UTC")
                status, body, attempts, error = call(transport, url, key, key_param, max_attempts, backoff_seconds)
                outcomes.append((requested_at, status, body, attempts, error))
                time.sleep(max(0.0, spacing_seconds - (time.monotonic() - started)))
            out = pdf[columns].reset_index(drop=True)
            extra = pd.DataFrame(outcomes, columns=[f.name for f in CALL_FIELDS])
            extra["status"] = extra["status"].astype("Int64")
            extra["attempts"] = extra["attempts"].astype("int64")
            yield pd.concat([out, extra], axis=1)

    if partitions:
        source = source.repartition(partitions)
    return source.mapInPandas(run, schema)


def fetch_paced(
    requests: DataFrame,
    keep: list[str],
    transport_factory: Callable[[], Transport],
    credential: Callable[[], str | None] | None = None,
    *,
    per_minute: int,
    workers: int = 8,
    key_param: str = "appid",
    max_attempts: int = 3,
) -> DataFrame:
    """Like :func:`fetch`, with at most ``per_minute`` calls in any minute by all tasks together.

    Rows are called in the order of their ``position`` (from 1). Each task has an
    equal share of the rate. Failed calls are repeated after all first ones, at
    the same rate. The calls are made at once and their outcomes checkpointed.
    """
    tasks = math.gcd(workers, per_minute)
    waiting, answered = requests, []
    for attempt in range(1, max_attempts + 1):
        dealt = waiting.repartitionById(tasks, F.pmod("position", F.lit(tasks)).cast("int")).sortWithinPartitions("position")
        outcomes = fetch(
            dealt, [*keep, "position"], transport_factory, credential,
            key_param=key_param, max_attempts=1, spacing_seconds=60 * tasks / per_minute,
        ).withColumn("attempts", F.lit(attempt).cast("bigint")).checkpoint()
        again = F.col("status").isNull() | F.col("status").isin(*RETRY_STATUSES)
        last = attempt == max_attempts
        answered.append(outcomes if last else outcomes.where(~again))
        waiting = outcomes.where(again).select(*requests.columns)
        if last or waiting.isEmpty():
            break
    out = answered[0]
    for more in answered[1:]:
        out = out.unionByName(more)
    return out
