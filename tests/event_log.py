"""Helpers for capturing and inspecting the Spark event log for a block of code."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled with the block's Spark events on exit. The log is written to a new ``folder``."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    events: list[dict] = []
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_bytes().splitlines()))


def plan_nodes(events: list[dict], node_name: str) -> list[dict]:
    """Return the nodes with the given name from all logged physical plans."""
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    return [
        node
        for plan in plans
        for node in _walk_plan(plan)
        if node["nodeName"] == node_name
    ]


def _walk_plan(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan(child)


def max_broadcast_rows(events: list[dict]) -> int:
    """Return the row count of the largest table collected for a broadcast join."""
    metrics = (
        metric
        for node in plan_nodes(events, "BroadcastExchange")
        for metric in node["metrics"]
    )
    accumulator_ids = {
        metric["accumulatorId"]
        for metric in metrics
        if metric["name"] == "number of output rows"
    }
    updates = (update for event in events for update in event.get("accumUpdates", ()))
    return max(
        (
            count
            for accumulator_id, count in updates
            if accumulator_id in accumulator_ids
        ),
        default=0,
    )


def max_buffered_write_rows(events: list[dict]) -> int:
    """Return the most rows written by any task that used execution memory, which catches sorts not shown in a plan."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    buffering_tasks = (
        task for task in task_metrics if task["Peak On Heap Execution Memory"]
    )
    return max(
        (task["Output Metrics"]["Records Written"] for task in buffering_tasks),
        default=0,
    )
