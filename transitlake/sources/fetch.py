"""fetch_feeds: poll provider endpoints and land the bodies.

The endpoint table has one row per request: ``feed`` (``trip_updates``,
``vehicle_positions``, ``alerts`` or ``static``), ``source``, ``url`` and
``timeout_s``.  Executors issue the requests in parallel, each with the API key
read from their own environment (never from a column, so it is not logged or
stored), a timeout, and a bounded retry with exponential backoff.  Bodies are
landed before anything decodes them, because a retried fetch would not return
the same bytes: ``<landing>/<source>/<feed>/<epoch micros>.pb`` (``.zip`` for
the static archive).
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.sources.files import filesystem, for_executors, with_scheme

# Retry policy: attempts in all, and the first pause; the pause doubles each time.
ATTEMPTS = 3
BACKOFF_S = 2.0
# Header that carries the provider key, as "<scheme> <key>".
AUTH_HEADER = "Authorization"
AUTH_SCHEME = "apikey"
DEFAULT_TIMEOUT_S = {"static": 180.0}
REALTIME_TIMEOUT_S = 30.0
_EPOCH = datetime.fromtimestamp(0, timezone.utc)

Transport = Callable[[str, dict, float], bytes]


def urllib_transport(url: str, headers: dict, timeout: float) -> bytes:
    """GET with the standard library; raises on HTTP errors (and reads file:// URLs)."""
    import urllib.request

    request = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


def _is_retryable(exc: Exception) -> bool:
    code = getattr(exc, "code", None)
    return code is None or code >= 500 or code == 429


def fetch_one(url: str, headers: dict, timeout: float, transport: Transport, attempts: int, backoff_s: float, sleep=time.sleep) -> bytes:
    """One request with retries: 5xx, 429 and network errors are retried; other
    HTTP errors (such as 401) fail at once."""
    for attempt in range(attempts):
        try:
            return transport(url, headers, timeout)
        except Exception as exc:  # transports raise their own error types
            if attempt == attempts - 1 or not _is_retryable(exc):
                raise
            sleep(backoff_s * 2**attempt)
    raise RuntimeError("unreachable")


def _fetcher(landing: str, api_key_env: str | None, transport: Transport | None, attempts: int, backoff_s: float):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(landing)
        key = os.environ.get(api_key_env) if api_key_env else None
        headers = {AUTH_HEADER: f"{AUTH_SCHEME} {key}"} if key else {}
        send = transport or urllib_transport
        for batch in batches:
            out = {k: [] for k in ("feed", "source", "fetched_at", "path", "n_bytes", "error")}
            rows = zip(*[batch.column(c).to_pylist() for c in ("feed", "source", "url", "timeout_s", "fetched_at")])
            for feed, source, url, timeout_s, recorded_at in rows:
                timeout = timeout_s or DEFAULT_TIMEOUT_S.get(feed, REALTIME_TIMEOUT_S)
                fetched_at = recorded_at or datetime.now(timezone.utc)
                path, size, error = None, None, None
                try:
                    body = fetch_one(url, headers, timeout, send, attempts, backoff_s)
                    micros = (fetched_at - _EPOCH) // timedelta(microseconds=1)
                    ext = "zip" if feed == "static" else "pb"
                    folder = f"{base.rstrip('/')}/{source}/{feed}"
                    fs.create_dir(folder, recursive=True)
                    inner = f"{folder}/{micros}.{ext}"
                    with fs.open_output_stream(inner) as stream:
                        stream.write(body)
                    path = with_scheme(landing, base, inner)
                    size = len(body)
                except Exception as exc:  # one failed endpoint must not stop the others
                    error = f"{type(exc).__name__}: {exc}"
                out["feed"].append(feed)
                out["source"].append(source)
                out["fetched_at"].append(fetched_at)
                out["path"].append(path)
                out["n_bytes"].append(size)
                out["error"].append(error)
            yield pa.RecordBatch.from_pydict(
                {
                    "feed": pa.array(out["feed"], pa.string()),
                    "source": pa.array(out["source"], pa.string()),
                    "fetched_at": pa.array(out["fetched_at"], pa.timestamp("us", tz="UTC")),
                    "path": pa.array(out["path"], pa.string()),
                    "n_bytes": pa.array(out["n_bytes"], pa.int64()),
                    "error": pa.array(out["error"], pa.string()),
                }
            )

    return fetch


def fetch_feeds(
    endpoints: DataFrame,
    landing: str,
    api_key_env: str | None = None,
    transport: Transport | None = None,
    attempts: int = ATTEMPTS,
    backoff_s: float = BACKOFF_S,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch every endpoint and land its body; returns one row per endpoint with
    (feed, source, fetched_at, path, n_bytes, error).  A failed endpoint has a
    NULL path and the error text; the others still land.  Endpoints that replay
    recorded polls may name each one's time in a ``fetched_at`` column.

    The result is computed once per action, and every action fetches again; write
    it or cache it if it is used more than once.
    """
    recorded_at = F.col("fetched_at") if "fetched_at" in endpoints.columns else F.lit(None)
    df = endpoints.select(
        "feed", "source", "url", F.col("timeout_s").cast("double"), recorded_at.cast("timestamp").alias("fetched_at")
    )
    if parallelism:
        df = df.repartition(parallelism)
    return df.mapInArrow(
        _fetcher(for_executors(endpoints.sparkSession, landing), api_key_env, transport, attempts, backoff_s),
        "feed string, source string, fetched_at timestamp, path string, n_bytes long, error string",
    )


def fetch_and_land(
    endpoints: DataFrame,
    landing: str,
    api_key_env: str | None = None,
    transport: Transport | None = None,
    attempts: int = ATTEMPTS,
    backoff_s: float = BACKOFF_S,
) -> DataFrame:
    """Fetch once, land the bodies and record the run in ``<landing>/_fetch_log``;
    returns this run's log rows as read back."""
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    log = f"{landing.rstrip('/')}/_fetch_log"
    fetched = fetch_feeds(endpoints, landing, api_key_env, transport, attempts, backoff_s)
    fetched.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(log)
    spark = endpoints.sparkSession
    return spark.read.parquet(log).where(F.col("run") == run).drop("run")
