"""Answering requests with the network that was in force when they were made."""

from __future__ import annotations

import datetime as dt

import pytest

from fitserve.operators.network import Network
from fitserve.plans.store import ModelStore
from fitserve.streaming import scoring
from fitserve.streaming.commands import announced_versions

SCHEMA = "request_id bigint, requested_at timestamp, route string, feature_str string"
START = dt.datetime(2024, 1, 1)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def net(winner: str) -> Network:
    """A network that gives every sample the same class."""
    rows = [(0, src, dst, float(src == -1 and dst == "ab".index(winner))) for src in range(-1, 4) for dst in range(2)]
    return Network.from_rows(rows, ["a", "b"], ["softmax"])


def drop(spark, folder, rows):
    table = spark.createDataFrame([(i, at(m), "class", text) for i, m, text in rows], SCHEMA)
    table.coalesce(1).write.mode("append").parquet(folder)


def answers(spark, out):
    return sorted((r["request_id"], r["status"], r["label"], r["version"]) for r in scoring.stamped_answers(spark, out).collect())


def test_swap_without_a_stop_restart_and_replay(spark, tmp_path, monkeypatch):
    source, out, ckpt = (str(tmp_path / n) for n in ("source", "out", "ckpt"))
    store = ModelStore(spark, str(tmp_path / "store"))
    store.save_classifier("n", net("a"), 0, published_at=at(-100))
    drop(spark, source, [(1, 5, "1,2,3,4"), (2, 30, "1,2,3"), (3, 40, "1,2,3,4")])

    def start(available_now):
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        return scoring.classify_with_version_in_force(stream, store, "n", out, ckpt, available_now)

    running = start(available_now=False)
    running.processAllAvailable()
    first = [(1, "ok", "a", 0), (2, "invalid", None, 0), (3, "ok", "a", 0)]
    assert answers(spark, out) == first
    # Version 7 comes while the stream runs. A late request from before is still answered by version 0.
    store.save_classifier("n", net("b"), 7, published_at=at(50))
    store.save_classifier("n", net("a"), 5, published_at=at(55))  # older than what is in force
    drop(spark, source, [(4, 49, "1,2,3,4"), (5, 50, "1,2,3,4"), (6, 60, "1,2,3,4,1,2,3,4")])
    running.processAllAvailable()
    running.stop()
    second = first + [(4, "ok", "a", 0), (5, "ok", "b", 7), (6, "ok", "b", 7), (6, "ok", "b", 7)]
    assert answers(spark, out) == second

    # The next batch fails after it was answered, and a version with an earlier time appears before it is run again.
    drop(spark, source, [(7, 70, "1,2,3,4")])
    load = store.load_classifier

    def lost(*args):
        raise OSError("the driver is lost")

    monkeypatch.setattr(store, "load_classifier", lost)
    with pytest.raises(Exception, match="lost"):
        start(available_now=True).awaitTermination()
    monkeypatch.setattr(store, "load_classifier", load)
    store.save_classifier("n", net("a"), 9, published_at=at(65))
    start(available_now=True).awaitTermination()
    start(available_now=True).awaitTermination()
    assert answers(spark, out) == second + [(7, "ok", "b", 7)]


def test_announcements_end_at_the_first_kill(spark):
    rows = [
        (3, "api", "NEW_MODEL", at(3)), (5, "api", "new_model", at(4)), (6, "API", "NEW_MODEL", at(4)), (8, "api", "NEW_MODEL", at(1)),
        (9, "other", "KILL", at(4)), (11, "api", "KILL", at(9)), (12, "api", "NEW_MODEL", at(2)), (14, "api", "KILL", at(9)),
    ]
    table = spark.createDataFrame(rows, "seq bigint, channel string, data string, sent_at timestamp")
    assert sorted(map(tuple, announced_versions(table, "api").collect())) == [(3, at(3)), (8, at(1))]
    assert announced_versions(table, "none").count() == 0
    assert announced_versions(table.where("data != 'KILL'"), "api").count() == 3
