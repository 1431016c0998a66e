"""Alerts for accounts that have stopped landing anything, from the landing stream.

Every account keeps its last landing as state and a timer that runs out once the whole stream has
moved on by more than the allowed silence. State and timers are in the checkpoint, so a restarted
query neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tidings.functions.plan import broadcast_if_small
from tidings.operators.cursors import tracked_accounts

ALERTS = "account string, last_landed timestamp, alert_at timestamp"
#: How far the stream's clock stays behind its newest landing, so that files landing together are all in time.
SLACK_MS = 1_000
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SilenceWatch(StatefulProcessor):
    """Emits an alert per silence of an account: gaps between its landings, and a last one that has no end yet."""

    def __init__(self, silence_ms: int):
        self.silence_ms = silence_ms

    def init(self, handle) -> None:
        self.handle = handle
        # Microseconds of the last landing, and whether its silence has been reported.
        self.last = handle.getValueState("last", "landed long, reported boolean")

    def _alert(self, key: tuple, landed: int):
        import pandas as pd

        at = pd.Series(pd.to_datetime([landed, landed + self.silence_ms * 1_000], unit="us"))
        return pd.DataFrame({"account": [key[0]], "last_landed": [at[0]], "alert_at": [at[1]]})

    def handleInputRows(self, key, rows: Iterator, timerValues) -> Iterator:
        landings = sorted({int(t) for batch in rows for t in batch["landed_us"]})
        if self.last.exists():
            before, reported = self.last.get()
            landings = [before, *(t for t in landings if t > before)]
        else:
            reported = False
        for landed, following in zip(landings, landings[1:]):
            if following - landed > self.silence_ms * 1_000 and not reported:
                yield self._alert(key, landed)
            reported = False
        self.last.update((landings[-1], reported))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if not reported:
            self.handle.registerTimer(landings[-1] // 1_000 + self.silence_ms - SLACK_MS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator:
        due = expiredTimerInfo.getExpiryTimeInMs()
        if timerValues.getCurrentWatermarkInMs() > due:
            landed, _ = self.last.get()
            self.last.update((landed, True))
            yield self._alert(key, landed)
        else:
            self.handle.registerTimer(due + 1)

    def close(self) -> None:
        pass


def start_silence_alerts(feed: DataFrame, outlets: DataFrame, out_dir: str, checkpoint: str, silence: dt.timedelta = dt.timedelta(hours=24), available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Append an alert to ``out_dir`` per tracked account and silence of more than ``silence``.

    ``feed`` is the stream of landed rows in landing order, readable or not. All accounts move the clock
    on, untracked ones too. An account that never lands is never silent.
    """
    spark = feed.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    tracked = broadcast_if_small(tracked_accounts(outlets))
    landings = feed.select("account", "landed_at", F.unix_micros("landed_at").alias("landed_us")).withWatermark("landed_at", f"{SLACK_MS} milliseconds")
    watch = SilenceWatch(silence // dt.timedelta(milliseconds=1))
    alerts = landings.join(tracked, "account", "left_semi").groupBy("account").transformWithStateInPandas(watch, ALERTS, "Append", "EventTime")
    writer = alerts.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
