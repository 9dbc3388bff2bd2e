"""Count windows over a stream: one summary for every ``size`` messages of a sensor.

Messages count in the order of their producer's clock, whatever batch brings
them.  A sensor's state is its half-full group and the number of full ones.  Most
batches go on from there.  Where a message is older than what its sensor was
seen to send, the sensor's windows are computed again from the first one that the
message changes, and published anew under the same number.  So neither the cut
into batches nor a restart in the middle of a group changes what the topic holds
in the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.operators.scan import Fold, running

POSITION = "struct<time: timestamp, partition: int, offset: long>"
MESSAGES = f"id string, at {POSITION}, timestamp long, temperature double"
OPEN = (f"id string, full long, seen timestamp, "
        f"messages array<struct<at: {POSITION}, timestamp: long, temperature: double>>")
SUMMARIES = ("id string, window_no long, min_temperature double, last_timestamp long, "
             f"first {POSITION}, last {POSITION}, version long")


def latest(summaries: DataFrame) -> DataFrame:
    """The last published version of every window."""
    columns = [c for c in summaries.columns if c not in ("id", "window_no")]
    newest = F.max_by(F.struct(*columns), "version").alias("_newest")
    return summaries.groupBy("id", "window_no").agg(newest).select("id", "window_no", "_newest.*")


def _starts(messages: DataFrame, before: DataFrame, published: DataFrame) -> DataFrame:
    """``id, full, late, first, start`` of each sensor with new messages.

    ``full`` windows stay as they are.  A late sensor's further messages are those
    from position ``start`` on, and all from time ``first`` on.
    """
    firsts = messages.groupBy("id").agg(F.min("at.time").alias("first"))
    known = firsts.join(before, "id", "left").select(
        "id", "first", F.coalesce("full", F.lit(0)).alias("full"),
        F.coalesce(F.col("first") <= F.col("seen"), F.lit(False)).alias("late"),
        F.get("messages", F.lit(0))["at"].alias("start"))
    changed = (latest(published).join(known.where("late").select("id", F.col("first").alias(
        "_first")), "id").where("last.time >= _first").groupBy("id").agg(
            F.min("window_no").alias("changed"), F.min_by("first", "window_no").alias("again")))
    return known.join(changed, "id", "left").select(
        "id", F.coalesce(F.col("changed") - 1, "full").alias("full"), "late", "first",
        F.coalesce("again", "start").alias("start"))


def summarise(messages: DataFrame, before: DataFrame, published: DataFrame,
              history: Callable[[object], DataFrame], version: int, size: int = 10,
              **scan) -> tuple[DataFrame, DataFrame]:
    """New summaries, and the state that the next batch starts from.

    ``messages`` are new, each once, with the columns of ``MESSAGES``.  ``before``
    is the state (``OPEN``) and ``published`` the summaries of earlier batches.
    ``history(time)`` returns all messages since a time, the new ones included.
    """
    columns = ["id", "at", "timestamp", "temperature"]
    starts = _starts(messages, before, published)
    on_time = starts.where("not late").select("id", "full")
    held = before.join(on_time.select("id"), "id", "left_semi").select(
        "id", F.inline("messages"))
    rows = messages.select(columns).union(held.select(columns)).join(on_time, "id")
    since = starts.where("late").agg(F.min(F.least("first", "start.time"))).first()[0]
    if since is not None:
        late = starts.where("late").drop("late")
        rows = rows.union(history(since).select(columns).join(late, "id").where(
            "at >= start or at.time >= first").select(*columns, "full"))
    rows = rows.select("*", F.unix_micros("at.time").alias("_time"))
    numbered = running(rows, ["id"], ["_time", "at"], [Fold("_n", "count", F.lit(1))], **scan)
    groups = numbered.groupBy("id", "full", F.expr(f"(_n - 1) div {size} + 1").alias("_no")).agg(
        F.array_sort(F.collect_list(F.struct("at", "timestamp", "temperature"))).alias("messages"))
    whole, last = F.size("messages") == size, F.element_at("messages", -1)
    temperatures = F.filter(F.col("messages.temperature"), lambda t: ~F.isnan(t))
    summaries = groups.where(whole).select(
        "id", (F.col("full") + F.col("_no")).alias("window_no"),
        F.array_min(temperatures).alias("min_temperature"),
        last["timestamp"].alias("last_timestamp"), F.get("messages", F.lit(0))["at"].alias("first"),
        last["at"].alias("last"), F.lit(version).cast("long").alias("version"))
    state = groups.groupBy("id", "full").agg(
        F.count_if(whole).alias("_whole"), F.max(last["at"]["time"]).alias("seen"),
        F.max(F.when(~whole, F.col("messages"))).alias("messages")).select(
            "id", (F.col("full") + F.col("_whole")).alias("full"), "seen",
            F.coalesce("messages", F.array()).alias("messages"))
    return summaries, state.union(before.join(starts, "id", "left_anti"))
