"""Fetching JSON responses for a table of requests, on the executors.

Requests are spread over a bounded number of partitions (the number of
concurrent connections the services tolerate) and each partition fetches its
rows with retries. Every attempt is landed as one row, so failures stay visible
and a re-run can pick up the requests whose last attempt failed.

The transport is a picklable callable ``(url, params) -> (status, body)`` that
raises on a network error; the default one uses the standard library. Credentials
are never part of ``params``: a transport that needs a key adds it itself, and
error texts are cut before they could echo one back.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, dict], tuple]

ATTEMPT_SCHEMA = "request_seq long, attempt int, fetched_at timestamp, status int, body string, error string"


class HttpTransport:
    """GET ``url?params`` with a timeout; returns (status, body)."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def __call__(self, url: str, params: dict) -> tuple:
        full = f"{url}?{urllib.parse.urlencode(params)}" if params else url
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")


def _answered(status: int | None, body: str | None) -> bool:
    """Whether a response answers its request: status 200 and a body of valid JSON."""
    try:
        json.loads(body or "")
    except ValueError:
        return False
    return status == 200


def _attempts(rows: pd.DataFrame, transport: Transport, max_attempts: int, wait_seconds: float) -> pd.DataFrame:
    out = []
    for seq, url, params, first in zip(rows["request_seq"], rows["url"], rows["params"], rows["next_attempt"]):
        params = dict(params) if params is not None else {}
        for attempt in range(first, first + max_attempts):
            status, body, error = None, None, None
            try:
                status, body = transport(url, params)
            except Exception as e:  # a network failure is landed, not raised
                error = type(e).__name__
            out.append((int(seq), attempt, datetime.now(timezone.utc), status, body, error))
            if _answered(status, body):
                break
            if attempt < first + max_attempts - 1 and wait_seconds > 0:
                time.sleep(wait_seconds)
    return pd.DataFrame(out, columns=["request_seq", "attempt", "fetched_at", "status", "body", "error"])


def fetch_payloads(
    requests: DataFrame,
    transport: Transport | None = None,
    max_attempts: int = 3,
    wait_seconds: float = 2.0,
    concurrency: int = 8,
) -> DataFrame:
    """One row per attempt: (request_seq, attempt, fetched_at, status, body, error).

    A request is sent until it is answered with valid JSON, at most ``max_attempts`` times.
    Attempts are numbered from the column ``next_attempt`` if there is one, else from 1.
    """
    t = transport or HttpTransport()
    if "next_attempt" not in requests.columns:
        requests = requests.withColumn("next_attempt", F.lit(1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield _attempts(b, t, max_attempts, wait_seconds)

    return (
        requests.select("request_seq", "url", "params", "next_attempt")
        .repartition(concurrency, "request_seq")
        .mapInPandas(run, ATTEMPT_SCHEMA)
    )
