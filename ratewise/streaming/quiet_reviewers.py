"""Notice from the review stream when a reviewer has gone quiet.

The time at which reviews are loaded is the only clock. Every reviewer has a deadline that their next
review puts off; when the stream passes it, the silence is reported, once. Reviewers share a state in
groups, as a call of Python for each reviewer would take most of the time. A group has one timer, for the
first deadline of its reviewers, and keeps in the state store who they are and which reviews they wrote.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from ratewise.session import DEFAULT_CONF
from ratewise.streaming.reviews import append_stream, review_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUIET_SCHEMA = "user_id string, quiet_since timestamp, reviews long"
# Groups of reviewers that share a state. A stream keeps the number it began with.
REVIEWER_GROUPS = 512
REVIEWERS = pa.schema({"user_id": pa.string(), "loaded_us": pa.int64(), "reviews": pa.int64(), "reported": pa.bool_()})
WRITTEN = pa.schema({"user_id": pa.string(), "review_id": pa.string()})
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _load(state, schema: pa.Schema) -> pd.DataFrame:
    if state.exists():
        return pa.ipc.open_stream(state.get()[0]).read_pandas()
    return schema.empty_table().to_pandas()


def _store(state, rows: pd.DataFrame, schema: pa.Schema) -> None:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    state.update((sink.getvalue().to_pybytes(),))


def follow_reviewers(known: pd.DataFrame, times: pd.DataFrame, quiet_us: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Reviewers after new activity, and the silences that it ended before they were reported.

    ``known`` holds one row per reviewer, ``times`` their new reviews per ``loaded_us``, in that order.
    """
    steps = pd.concat([known, times.assign(reported=False)], ignore_index=True).astype(known.dtypes)
    steps = steps.sort_values("user_id", kind="stable", ignore_index=True)
    by_user = steps.groupby("user_id", sort=False)
    arrived = steps["loaded_us"].to_numpy()
    latest = by_user["loaded_us"].cummax()
    # A report holds until there is later activity.
    reported = by_user["reported"].transform("first") & (latest == by_user["loaded_us"].transform("first"))
    steps = steps.assign(loaded_us=latest, reviews=by_user["reviews"].cumsum(), reported=reported)
    users = steps["user_id"].to_numpy()
    more = users[1:] == users[:-1]
    before = steps.iloc[:-1]
    ended = more & (arrived[1:] - before["loaded_us"].to_numpy() > quiet_us) & ~before["reported"].to_numpy()
    return steps[np.append(~more, True)], before[ended]


class QuietReviewers(StatefulProcessor):
    """Per group of users their last activity, their distinct reviews and a timer for the first silence to come."""

    def __init__(self, quiet_us: int):
        self.quiet_us = quiet_us

    def init(self, handle) -> None:
        self.handle = handle
        self.reviewers = handle.getValueState("reviewers", "rows binary")
        self.written = handle.getValueState("written", "rows binary")

    def _deadlines(self, reviewers: pd.DataFrame) -> pd.Series:
        """The milliseconds in which the silences of ``reviewers`` are complete."""
        return (reviewers["loaded_us"] + self.quiet_us) // 1000

    def _keep(self, reviewers: pd.DataFrame) -> None:
        _store(self.reviewers, reviewers, REVIEWERS)
        waiting = self._deadlines(reviewers[~reviewers["reported"]])
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(waiting):
            self.handle.registerTimer(int(waiting.min()))

    @staticmethod
    def _silences(reviewers: pd.DataFrame) -> pd.DataFrame:
        return reviewers[["user_id", "loaded_us", "reviews"]].rename(columns={"loaded_us": "quiet_us"})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat([batch[["user_id", "review_id", "loaded_us"]] for batch in rows], ignore_index=True)
        arrived = arrived.sort_values("loaded_us", kind="stable")
        known = _load(self.written, WRITTEN)
        written = pd.concat([known, arrived[["user_id", "review_id"]]], ignore_index=True)
        new = ~written.duplicated()
        arrived["reviews"] = new.to_numpy()[len(known):].astype(np.int64)
        if arrived["reviews"].any():
            _store(self.written, written[new], WRITTEN)
        times = arrived.groupby(["user_id", "loaded_us"], as_index=False)["reviews"].sum()
        reviewers, ended = follow_reviewers(_load(self.reviewers, REVIEWERS), times, self.quiet_us)
        self._keep(reviewers)
        yield self._silences(ended)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        reviewers = _load(self.reviewers, REVIEWERS)
        # The timer stands for all deadlines that the stream has passed.
        passed = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs() - 1)
        due = ~reviewers["reported"] & (self._deadlines(reviewers) <= passed)
        self._keep(reviewers.assign(reported=reviewers["reported"] | due))
        yield self._silences(reviewers[due])

    def close(self) -> None:
        pass


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Timers and maps need the RocksDB state store; the session's own setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def stream_quiet_reviewers(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           days: int = 180, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append ``(user_id, quiet_since, reviews)`` to ``out_dir`` for every silence of over ``days`` days.

    Any row of a user is activity, repeats and edits included; null users are skipped. ``reviews`` are
    the distinct reviews loaded by then. The stream must arrive in the order of ``loaded_at``. A silence
    is reported once the stream is at most 2 milliseconds past its end.
    """
    # A row loaded at the same moment as the newest one so far still counts.
    clock = review_stream(spark, source_dir, max_files_per_trigger).withWatermark("loaded_at", "1 millisecond")
    rows = clock.where(F.col("user_id").isNotNull()).select(
        "user_id", "review_id", "loaded_at", F.unix_micros("loaded_at").alias("loaded_us"),
        F.pmod(F.xxhash64("user_id"), F.lit(REVIEWER_GROUPS)).alias("reviewers_group"))
    with _state_on_disk(spark):
        silences = rows.groupBy("reviewers_group").transformWithStateInPandas(
            QuietReviewers(days * 86_400_000_000), "user_id string, quiet_us long, reviews long", "Append",
            "EventTime")
        found = silences.select("user_id", F.timestamp_micros("quiet_us").alias("quiet_since"), "reviews")
        return append_stream(found, out_dir, checkpoint_dir)


def read_quiet_reviewers(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(QUIET_SCHEMA).parquet(out_dir)
