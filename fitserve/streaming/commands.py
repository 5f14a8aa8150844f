"""Rebuilding models on command: a stream of channel messages drives builds.

For each mining channel there is one build at start (version 0), then one build per message
whose data is exactly BUILD_MODEL, with the message's `seq` as version, until the first KILL on
that channel; later messages on it are ignored, also after a restart. Commands are few, so each
micro-batch's commands are ordered on the driver; the builds themselves are Spark jobs. Channels
don't wait for each other: each has a queue of its own, so the services' builds share the cluster.

Every step is idempotent: a build is skipped when its version already exists in the model store,
and the stopped state is a table of KILL rows that is only ever appended to. Replaying a batch
after a failure therefore writes no second version.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitserve.plans.store import path_exists

BUILD = "BUILD_MODEL"
KILL = "KILL"
LOG_SCHEMA = "channel string, version bigint, built_at timestamp"
STOP_SCHEMA = "channel string, seq bigint"

Builder = Callable[[int], object]


def announced_versions(commands: DataFrame, channel: str) -> DataFrame:
    """The versions that NEW_MODEL messages on a channel announce: version (the message's seq) and sent_at.

    Messages after the channel's first KILL, in order of seq, no longer count.
    """
    own = commands.where(F.col("channel") == channel)
    stop = own.where(F.col("data") == KILL).agg(F.min("seq").alias("stop"))
    announced = own.where(F.col("data") == "NEW_MODEL").crossJoin(F.broadcast(stop))
    return announced.where("stop IS NULL OR seq < stop").select(F.col("seq").alias("version"), "sent_at")


class CommandState:
    """Build log and stopped channels, kept as append-only tables under a folder.

    Channels share the tables, and two appends to one table at the same time can lose rows, so a
    lock lets one write at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._writing = threading.Lock()

    def _append(self, name: str, row: tuple, schema: str) -> None:
        with self._writing:
            self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(os.path.join(self.root, name))

    def _read(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.root, name)
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def stopped(self) -> set[str]:
        return {r["channel"] for r in self._read("stopped", STOP_SCHEMA).select("channel").distinct().collect()}

    def built(self) -> set[tuple[str, int]]:
        return {(r["channel"], r["version"]) for r in self._read("builds", LOG_SCHEMA).collect()}

    def log_build(self, channel: str, version: int) -> None:
        self._append("builds", (channel, int(version), dt.datetime.now(dt.timezone.utc)), LOG_SCHEMA)

    def stop(self, channel: str, seq: int) -> None:
        self._append("stopped", (channel, int(seq)), STOP_SCHEMA)

    def builds(self) -> DataFrame:
        return self._read("builds", LOG_SCHEMA).select("channel", "version").distinct()


def _follow(state: CommandState, builders: dict[str, Builder], queues: dict[str, list[tuple[int, str]]]) -> None:
    """Obey each channel's messages in order, all channels at the same time.

    A failed build ends its own channel's queue; the others finish theirs before the error is raised.
    """
    spark = state.spark
    stopped, built = state.stopped(), state.built()

    def follow(channel: str) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", channel)
        for seq, data in queues[channel]:
            if data == KILL:
                state.stop(channel, seq)
                return
            if data == BUILD and (channel, seq) not in built:
                builders[channel](seq)
                state.log_build(channel, seq)

    open_channels = [channel for channel in queues if channel not in stopped]
    if open_channels:
        with ThreadPoolExecutor(len(open_channels)) as threads:
            list(threads.map(inheritable_thread_target(spark)(follow), open_channels))


def retrain_on_commands(
    commands: DataFrame,
    builders: dict[str, Builder],
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the command stream. `builders` maps a mining channel to a function of the version.

    Builders of different channels run at the same time, so each needs a model store of its own.
    """
    state = CommandState(commands.sparkSession, state_root)
    _follow(state, builders, {channel: [(0, BUILD)] for channel in builders})

    def handle(batch: DataFrame, batch_id: int) -> None:
        queues: dict[str, list[tuple[int, str]]] = {}
        for r in batch.where(F.col("channel").isin(list(builders))).select("seq", "channel", "data").orderBy("seq").collect():
            queues.setdefault(r["channel"], []).append((int(r["seq"]), r["data"]))
        _follow(state, builders, queues)

    writer = commands.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
