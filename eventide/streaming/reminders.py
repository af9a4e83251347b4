"""Reminders on a stream: openings are remembered between micro-batches until they are settled or overdue."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import reminders
from eventide.sources.stores import BatchSnapshots


def start_reminders(stream: DataFrame, key: str, order: str, time: str, opens: Column, settles: Column, minutes: int,
                    sink: Callable[[DataFrame, int], None], state_path: str, checkpoint: str) -> StreamingQuery:
    """Send each opening that is overdue (see ``operators.reminders``) to ``sink(rows, batch_id)``, once.

    A micro-batch is read together with the openings still waiting and the row
    that set the clock, which is all that its snapshot keeps. A replayed
    micro-batch starts from the same earlier snapshot, so with an idempotent sink
    no reminder is lost or doubled. Rows must arrive in rising ``order``.
    """
    snapshots = BatchSnapshots(stream.sparkSession, state_path)

    def run(df: DataFrame, batch_id: int) -> None:
        rows = df.select(key, order, time, opens.alias("opens"), settles.alias("settles"))
        before = snapshots.before(batch_id)
        rows = (rows if before is None else rows.unionByName(before)).persist()
        found = reminders.waits(rows, key, order, time, F.col("opens"), F.col("settles"), minutes).persist()
        try:
            sink(reminders.overdue(found), batch_id)
            waiting = found.where("due IS NULL AND settled IS NULL").select(key, order, time, F.lit(True).alias("opens"), F.lit(False).alias("settles"))
            clock = rows.agg(F.max_by(F.struct(key, order, time), time).alias("r")).where("r IS NOT NULL").select(
                "r.*", F.lit(False).alias("opens"), F.lit(False).alias("settles"))
            snapshots.write(batch_id, waiting.unionByName(clock))
        finally:
            found.unpersist()
            rows.unpersist()

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
