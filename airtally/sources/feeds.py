"""Fetch the hourly feeds over HTTP on the executors, or replay recorded responses."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.sql import aggregate, derive, project
from airtally.functions.text import format_plain_decimal
from airtally.operators.lineage import Measured
from airtally.operators.lookup import salted_join

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOK_BACK_DAYS = 30
REQUESTS_PER_BATCH = 256
POLICY_SETTINGS_PREFIX = "spark.airtally.fetch"

# Throttling and all server errors are retryable, as are timeouts.
THROTTLED, FIRST_SERVER_ERROR = 429, 500

_REQUEST_COLUMNS = ("city", "feed", "url")

Transport = Callable[[str, float], tuple[int, str]]

# Maps requests (city, feed, url) to one row per attempt, adding attempt, status, error and body.
Feed = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and concurrency settings. At most ``tasks * threads`` requests are in flight."""

    timeout_seconds: float = 30.0
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    tasks: int = 8
    threads: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "FetchPolicy":
        """Build a policy, overriding defaults with any ``spark.airtally.fetch.<field>`` settings."""
        conf = {
            field: spark.conf.get(f"{POLICY_SETTINGS_PREFIX}.{field.name}", None)
            for field in fields(cls)
        }
        return cls(
            **{field.name: field.type(value) for field, value in conf.items() if value}
        )


DEFAULT_POLICY = FetchPolicy()


def feed_requests(
    locations: DataFrame, feeds: DataFrame, past_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Build the request URL for every combination of location and feed.

    The feed list is sent to every task as a scalar subquery if it is within the broadcast threshold.
    Otherwise, a salted join is used.
    """
    feeds_df = project(feeds, "feed", "endpoint", hourly="array_join(variables, ',')")
    sized_feeds = Measured.of(
        feeds_df, "octet_length(concat_ws('', feed, endpoint, hourly)) + 48"
    )
    coords_df = project(
        locations,
        "city",
        lat=format_plain_decimal("lat"),
        lon=format_plain_decimal("lon"),
    )
    if sized_feeds.is_small:
        all_feeds = aggregate(
            sized_feeds.rows, feeds="collect_list(struct(feed, endpoint, hourly))"
        ).scalar()
        joined_df = coords_df.withColumn("feeds", all_feeds).select(
            "*", F.inline("feeds")
        )
    else:
        joined_df = salted_join(coords_df, sized_feeds.rows, on=[], spread_by="city")
    return project(
        joined_df,
        "city",
        "feed",
        url=f"""concat(endpoint, '?latitude=', lat, '&longitude=', lon, '&hourly=', hourly,
            '&past_days={past_days:d}')""",
    )


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Return the status and body of a GET request. HTTP error bodies are kept, as they explain the error."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def fetch_payloads(
    requests: DataFrame,
    transport: Transport = http_get,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Send each request, retrying on timeouts, throttling and server errors. Return one row per attempt.

    A transport failure produces a row with an ``error`` and a null ``body`` instead of failing the job.
    Every action on the result resends the requests, so materialize it before use.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        str_type, int_type = pa.string(), pa.int32()
        response_fields = {
            "attempt": int_type,
            "status": int_type,
            "error": str_type,
            "body": str_type,
        }
        schema = pa.schema(
            {"city": str_type, "feed": str_type, "url": str_type} | response_fields
        )
        send_request = partial(_fetch_with_retries, transport=transport, policy=policy)
        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, REQUESTS_PER_BATCH):
                    results = pool.map(
                        send_request, batch.slice(start, REQUESTS_PER_BATCH).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(
                        [row for rows in results for row in rows], schema
                    )

    repartitioned_df = requests.select(*_REQUEST_COLUMNS).repartition(
        policy.tasks, "city", "feed"
    )
    return repartitioned_df.mapInArrow(
        fetch_partition,
        "city STRING, feed STRING, url STRING, attempt INT, status INT, error STRING, body STRING",
    )


def replay_payloads(
    requests: DataFrame, replies: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replay recorded ``replies`` with the same output schema and retry logic as ``fetch_payloads``.

    A request's nth attempt is matched to the nth response recorded for its URL. A missing response or
    null status is treated as a timeout.
    """
    ranked_df = derive(
        replies, attempt="row_number() OVER (PARTITION BY url ORDER BY reply_id)"
    )
    responses_df = ranked_df.filter(
        f"attempt <= {policy.max_attempts} AND status IS NOT NULL"
    )
    attempts_df = project(
        requests,
        *_REQUEST_COLUMNS,
        attempt=f"explode(sequence(1, {policy.max_attempts}))",
    )
    is_non_retryable = f"status <> {THROTTLED} AND status < {FIRST_SERVER_ERROR}"
    joined_df = derive(
        attempts_df.join(responses_df, ["url", "attempt"], "left"),
        error="IF(status IS NULL, 'TimeoutError: no reply', NULL)",
        final=f"min(IF({is_non_retryable}, attempt, {policy.max_attempts})) OVER (PARTITION BY city, feed)",
    )
    return joined_df.filter("attempt <= final").select(
        *_REQUEST_COLUMNS, "attempt", "status", "error", "body"
    )


def _fetch_with_retries(
    request: dict, transport: Transport, policy: FetchPolicy
) -> list[dict]:
    attempts = []
    for attempt in range(1, policy.max_attempts + 1):
        if attempt > 1:
            time.sleep(policy.first_pause_seconds * 2 ** (attempt - 2))
        status = body = error = None
        try:
            status, body = transport(request["url"], policy.timeout_seconds)
        except (OSError, HTTPException, ValueError) as exc:
            error = f"{type(exc).__name__}: {exc}"
        attempts.append(
            request
            | {"attempt": attempt, "status": status, "error": error, "body": body}
        )
        if error is None and status != THROTTLED and status < FIRST_SERVER_ERROR:
            break
    return attempts
