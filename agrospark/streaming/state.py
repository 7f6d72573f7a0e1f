"""Keyed state of the telemetry streams: the messages of one controller and day, as one compact record.

A batch reads and writes only the records of the days it brings messages for, and no output of earlier
batches. A day is computed anew when it gets a message, so files may land in any order; what comes out are the rows
that are new or have changed. Days are keys of their own, so a controller that sends a large share of all messages is
handled by many tasks. Records stay for good, about 20 to 40 bytes a message, on the executors' disks and in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
# Sub-keys that share the readings of one controller where its settings have to reach all of them.
PARTS = 4
# Days whose readings share one record there: each look into the state costs more than reading some days too many.
PERIOD_DAYS = 16
# Messages that a task holds at most before it packs them.
PACKED_ROWS = 500_000


def day_of(ts="ts"):
    """Days since the epoch in UTC: the part of the state key that splits a controller's messages."""
    return F.floor(F.unix_micros(ts) / DAY_US).cast("int")


def _records(frames: Iterator[pd.DataFrame], kind: np.dtype) -> np.ndarray:
    """Rows of the frames as an array of ``kind``; a null number becomes NaN."""
    parts = [np.zeros(0, kind)]
    for frame in frames:
        part = np.zeros(len(frame), kind)
        for name in kind.names:
            part[name] = frame[name].to_numpy(kind[name], na_value=np.nan) if kind[name].kind == "f" else frame[name]
        parts.append(part)
    return np.concatenate(parts)


def _with_new(held: np.ndarray, arrived: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Held and arrived messages in (ts, seq) order, and which of them are new; a repeated message counts once."""
    arrived = arrived[np.unique(arrived["seq"], return_index=True)[1]]
    arrived = arrived[~np.isin(arrived["seq"], held["seq"])]
    both = np.concatenate([held, arrived])
    order = np.lexsort((both["seq"], both["ts"]))
    return both[order], order >= len(held)


class DayState(StatefulProcessor):
    """Keeps the messages of a controller and day; subclasses say what follows from them."""

    kind: np.dtype

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._held = handle.getValueState("messages", "record binary")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(self._held.get()[0] if self._held.exists() else b"", self.kind)
        both, new = _with_new(held, _records(rows, self.kind))
        if new.any():
            self._held.update((both.tobytes(),))
            yield self.changes(key[0], both, new)

    def changes(self, device_id: int, messages: np.ndarray, new: np.ndarray) -> pd.DataFrame:
        """Result rows that the new messages add or change."""
        raise NotImplementedError


class MotorDay(DayState):
    """States of both motors after each tank reading of a day.

    ``own`` is the state that a reading without a command gives motor 1, and -1 with a command, which leaves motor 1 as it was. Before
    the first reading without a command, motor 1 is null: it runs on from an earlier day.
    """

    kind = np.dtype([("ts", "<i8"), ("seq", "<i8"), ("own", "i1")])
    output = "device_id bigint, seq bigint, ts_us bigint, motor1 int, motor2 int"

    @staticmethod
    def _motor1(own: np.ndarray) -> np.ndarray:
        last = np.maximum.accumulate(np.where(own >= 0, np.arange(len(own)), -1))
        return np.where(last >= 0, own[last], -1)

    def changes(self, device_id, messages, new):
        own = messages["own"]
        motor1, changed = self._motor1(own), new.copy()
        changed[~new] = motor1[~new] != self._motor1(own[~new])
        rows = messages[changed]
        return pd.DataFrame({
            "device_id": np.full(len(rows), device_id), "seq": rows["seq"], "ts_us": rows["ts"],
            "motor1": pd.Series(motor1[changed]).astype("Int32").mask(motor1[changed] < 0), "motor2": (rows["own"] < 0).astype(np.int32)})


class FeedDay(DayState):
    """Number of readings, the latest reading and the last arrival of each hour of a day."""

    kind = np.dtype([("ts", "<i8"), ("seq", "<i8"), ("landed", "<i8"), ("moisture_pct", "<f8"), ("soil_temp", "<f8")])
    output = ("device_id bigint, window_us bigint, readings bigint, last_us bigint, moisture_pct double, soil_temp double, "
              "landed_us bigint")

    def changes(self, device_id, messages, new):
        hour = messages["ts"] // HOUR_US
        touched = np.unique(hour[new])
        first, end = np.searchsorted(hour, touched), np.searchsorted(hour, touched, "right")
        latest = messages[end - 1]
        return pd.DataFrame({
            "device_id": np.full(len(touched), device_id), "window_us": touched * HOUR_US, "readings": end - first,
            "last_us": latest["ts"], "moisture_pct": latest["moisture_pct"], "soil_temp": latest["soil_temp"],
            "landed_us": [messages["landed"][a:b].max() for a, b in zip(first, end)]})


class SettingsInForce(StatefulProcessor):
    """Gives each reading the settings in force at its time, and again when a later message changes them.

    One key holds all settings of a controller and one part of its readings, by period of some days. A setting's change looks up
    the periods from its own time on only.
    """

    setting = np.dtype([("ts", "<i8"), ("seq", "<i8"), ("which", "i1"), ("value", "<i4")])
    reading = np.dtype([("ts", "<i8"), ("seq", "<i8"), ("moisture_pct", "<f8"), ("soil_temp", "<f8"), ("probe_fault", "?")])
    names = ("categorie", "manual_switch")
    output = ("device_id bigint, seq bigint, ts_us bigint, moisture_pct double, soil_temp double, probe_fault boolean, "
              "categorie int, manual_switch int")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._settings = handle.getValueState("settings", "record binary")
        # A period goes by its first day.
        self._periods = handle.getMapState("readings", "day int", "record binary")

    def close(self) -> None:
        pass

    def _in_force(self, settings: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Value of each setting (row) at each time: the last update at or before it, or 0."""
        found = np.zeros((len(self.names), len(times)), np.int32)
        for which in range(len(self.names)):
            own = settings[settings["which"] == which]
            at = np.searchsorted(own["ts"], times, "right")
            found[which] = np.append(np.int32(0), own["value"])[at]
        return found

    @staticmethod
    def _period(ts):
        return ts // (PERIOD_DAYS * DAY_US) * PERIOD_DAYS

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        yield from self._changes(key, _records((f[f["which"] >= 0] for f in frames), self.setting),
                                 _records((f[f["which"] < 0] for f in frames), self.reading))

    def _changes(self, key, updates: np.ndarray, arrived: np.ndarray) -> Iterator[pd.DataFrame]:
        before = np.frombuffer(self._settings.get()[0] if self._settings.exists() else b"", self.setting)
        settings, new = _with_new(before, updates)
        period = self._period(arrived["ts"])
        held = {first for (first,) in self._periods.keys()}
        touched = set(np.unique(period).tolist())
        if new.any():
            self._settings.update((settings.tobytes(),))
            touched |= {first for first in held if first >= self._period(int(settings["ts"][new].min()))}
        out = []
        for first in sorted(touched):
            stored = self._periods.getValue((first,))[0] if first in held else b""
            both, fresh = _with_new(np.frombuffer(stored, self.reading), arrived[period == first])
            if fresh.any():
                self._periods.updateValue((first,), (both.tobytes(),))
            values = self._in_force(settings, both["ts"])
            changed = fresh | (values != self._in_force(before, both["ts"])).any(axis=0)
            if changed.any():
                out.append((both[changed], values[:, changed]))
        if out:
            found, values = np.concatenate([rows for rows, _ in out]), np.concatenate([v for _, v in out], axis=1)
            yield pd.DataFrame({"device_id": key[0], "seq": found["seq"], "ts_us": found["ts"], **{
                name: found[name] for name in self.reading.names[2:]}, **dict(zip(self.names, values))})


class PackedSettingsInForce(SettingsInForce):
    """The same for messages from :func:`pack_messages`."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        yield from self._changes(key, *(
            np.concatenate([np.zeros(0, kind), *(np.frombuffer(part, kind) for f in frames for part in f[name])])
            for name, kind in (("settings", self.setting), ("readings", self.reading))))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settings and readings as records, in one field per controller and part."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        devices = table["device_id"].combine_chunks().dictionary_encode("encode")
        # A message without a number is in no part; the lowest number stands for it.
        lowest = {"part": -1, "seq": np.iinfo(np.int64).min}
        values = {name: table[name].fill_null(lowest.get(name, 0)).to_numpy() for name in ("part", "ts", "seq", "which", "value")}
        values |= {name: table[name].fill_null(np.nan).to_numpy() for name in ("moisture_pct", "soil_temp")}
        values["probe_fault"] = table["probe_fault"].fill_null(False).to_numpy()
        group = devices.indices.to_numpy().astype(np.int64) * (PARTS + 1) + values["part"] + 1
        rows, fields = [], {"settings": [], "readings": []}
        for name, kind, own in (("settings", SettingsInForce.setting, values["which"] >= 0),
                                ("readings", SettingsInForce.reading, values["which"] < 0)):
            order = np.flatnonzero(own)
            order = order[np.argsort(group[order], kind="stable")]
            records = np.zeros(len(order), kind)
            for column in kind.names:
                records[column] = values[column][order]
            first = np.flatnonzero(np.diff(group[order], prepend=-1))
            rows += order[first].tolist()
            for field, found in fields.items():
                found += [records[a:b].tobytes() if field == name else b"" for a, b in zip(first, [*first[1:], len(order)])]
        return pa.record_batch([table["device_id"].combine_chunks().take(pa.array(rows, pa.int64())), pa.array(values["part"][rows], pa.int32()),
                                *(pa.array(f, pa.binary()) for f in fields.values())], ["device_id", "part", *fields])

    held, number = [], 0
    for batch in batches:
        held, number = [*held, batch], number + batch.num_rows
        if number >= PACKED_ROWS:
            yield packed(held)
            held, number = [], 0
    if number:
        yield packed(held)


def pack_messages(messages: DataFrame) -> DataFrame:
    """Messages for :class:`PackedSettingsInForce`: Spark hands rows to keyed state one by one, which costs more than all work on them."""
    return messages.repartition("device_id", "part").mapInArrow(
        _pack, "device_id bigint, part int, settings binary, readings binary")


def keep_state(messages: DataFrame, keys: list[str], processor: StatefulProcessor) -> DataFrame:
    """Stream of the rows that ``processor`` gives for each key; times go in and out as microseconds."""
    return messages.groupBy(*keys).transformWithStateInPandas(processor, processor.output, "Update", "None")
