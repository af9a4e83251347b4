"""Ordered per-key state on streams (``applyInPandasWithState``).

Analytic windows such as ``lag`` are not allowed on streams, so the previous
row, the running count or a user fold live in keyed state. Each micro-batch
hands a key's new rows to the function (possibly in several chunks); they are
sorted by the arrival number and must continue after the last one kept in
state. State is checkpointed with the query, so a restart resumes exactly
where the last committed micro-batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _ordered_rows(pdfs: Iterator[pd.DataFrame], order: list[str], last: tuple | None) -> pd.DataFrame:
    chunks = list(pdfs)
    rows = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
    if len(rows) > 1:
        rows = rows.sort_values(order, kind="stable")
    rows = rows.reset_index(drop=True)
    if last is not None and len(rows):
        first = tuple(rows.loc[0, order])
        if first <= last:
            raise ValueError(f"arrival order went back: {first} after {last}")
    return rows


def jump_alerts_stream(stream: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                       threshold: float = 5.0, time_col: str | None = None, ttl_seconds: float | None = None
                       ) -> DataFrame:
    """Streaming jump alerts: the previous reading of each key is kept in state across micro-batches.

    Output rows are the same as the batch ``jump_alerts`` whatever the
    micro-batch cuts, provided each key's rows arrive in rising ``order``.
    With ``time_col`` and ``ttl_seconds`` the remembered reading expires once
    ``time_col`` has advanced by the TTL or more (the batch ``jump_alerts_ttl``).
    """
    out_schema = f"{order} long, {key} string, prev_{value} double, {value} double"
    state_schema = "last_order long, prev double, prev_time timestamp"
    ttl = ttl_seconds

    def fold(k, pdfs, state: GroupState):
        last, prev, prev_time = (state.get if state.exists else (None, None, None))
        rows = _ordered_rows(pdfs, [order], None if last is None else (last,))
        if rows.empty:
            return
        vals = rows[value].to_numpy(dtype="float64", na_value=np.nan)
        prevs = np.empty_like(vals)
        prevs[1:] = vals[:-1]
        prevs[0] = np.nan if prev is None else prev
        with np.errstate(invalid="ignore"):
            fire = np.abs(vals - prevs) > threshold
        if ttl is not None:
            times = rows[time_col].to_numpy(dtype="datetime64[us]")
            prev_times = np.empty_like(times)
            prev_times[1:] = times[:-1]
            prev_times[0] = np.datetime64("NaT") if prev_time is None else np.datetime64(prev_time, "us")
            fire &= ~np.isnat(prev_times) & ((times - prev_times) < np.timedelta64(int(ttl_seconds * 1e6), "us"))
        seqs = rows[order].to_numpy()
        out = pd.DataFrame({order: seqs[fire], key: k[0], f"prev_{value}": prevs[fire], value: vals[fire]})
        tail = vals[-1]
        tail_time = None if ttl is None else pd.Timestamp(rows[time_col].iloc[-1]).to_pydatetime()
        state.update((int(seqs[-1]), None if np.isnan(tail) else float(tail), tail_time))
        yield out

    return stream.groupBy(key).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                     GroupStateTimeout.NoTimeout)


def idle_alerts_stream(stream: DataFrame, key: str = "sensor_id", order: str = "seq", time_col: str = "ingest_ts",
                       timeout_seconds: int = 60, delay: str = "10 seconds") -> DataFrame:
    """Alert when a key sends nothing for more than ``timeout_seconds`` of ``time_col`` after a row.

    Each row resets the key's timer. A gap seen inside the data alerts at
    once; otherwise an event-time timer fires when the watermark (the greatest
    ``time_col`` seen minus ``delay``) passes the last row's time plus the
    timeout, and the key's state is then dropped.
    """
    out_schema = f"{order} long, {key} string, last_{time_col} timestamp, alert_at timestamp"
    state_schema = "last_order long, last_time timestamp"
    gap = pd.Timedelta(seconds=timeout_seconds)

    def alert(k, o, t):
        t = pd.Timestamp(t)
        return {order: o, key: k, f"last_{time_col}": t, "alert_at": t + gap}

    def fold(k, pdfs, state: GroupState):
        if state.hasTimedOut:
            o, t = state.get
            state.remove()
            yield pd.DataFrame([alert(k[0], o, t)], columns=_names(out_schema))
            return
        last = state.get if state.exists else None
        rows = _ordered_rows(pdfs, [order], None if last is None else (last[0],))
        if rows.empty:
            return
        times = pd.to_datetime(rows[time_col]).reset_index(drop=True)
        out = []
        if last is not None and times.iloc[0] - pd.Timestamp(last[1]) > gap:
            out.append(alert(k[0], last[0], last[1]))
        nxt = times.shift(-1)
        for i in range(len(rows) - 1):
            if nxt.iloc[i] - times.iloc[i] > gap:
                out.append(alert(k[0], int(rows[order].iloc[i]), times.iloc[i]))
        t_last = times.iloc[-1]
        state.update((int(rows[order].iloc[-1]), t_last.to_pydatetime()))
        state.setTimeoutTimestamp(int((t_last + gap).value // 1_000_000))
        yield pd.DataFrame(out, columns=_names(out_schema))

    watermarked = stream.withWatermark(time_col, delay)
    return watermarked.groupBy(key).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                          GroupStateTimeout.EventTimeTimeout)


def _names(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def running_word_count_stream(tokens: DataFrame, word: str = "word", order: tuple[str, str] = ("line_id", "position")
                              ) -> DataFrame:
    """Streaming running word count: each word's count so far is kept in state."""
    out_schema = f"{order[0]} long, {order[1]} int, {word} string, n long"
    state_schema = "n long, last_line long, last_pos int"

    def fold(k, pdfs, state: GroupState):
        n, last_line, last_pos = (state.get if state.exists else (0, None, None))
        last = None if last_line is None else (last_line, last_pos)
        rows = _ordered_rows(pdfs, list(order), last)
        if rows.empty:
            return
        counts = n + pd.Series(range(1, len(rows) + 1), dtype="int64")
        out = pd.DataFrame({order[0]: rows[order[0]], order[1]: rows[order[1]], word: k[0], "n": counts})
        state.update((int(counts.iloc[-1]), int(rows[order[0]].iloc[-1]), int(rows[order[1]].iloc[-1])))
        yield out

    return tokens.groupBy(word).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                      GroupStateTimeout.NoTimeout)


def keyed_fold_stream(stream: DataFrame, key: str, order: str, step: Callable, initial: Callable,
                      out_schema: str, state_schema: str) -> DataFrame:
    """Run a user fold per key on a stream: ``step(state, row) -> (state, [output rows])``.

    ``initial()`` gives a new key's state (a tuple matching ``state_schema``).
    """
    def fold(k, pdfs, gs: GroupState):
        st = gs.get if gs.exists else initial()
        rows = _ordered_rows(pdfs, [order], None)
        out = []
        for rec in rows.to_dict("records"):
            st, emitted = step(st, rec)
            out.extend(emitted)
        gs.update(tuple(st))
        cols = [c.strip().split(" ")[0] for c in out_schema.split(",")]
        yield pd.DataFrame(out, columns=cols)

    return stream.groupBy(key).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                     GroupStateTimeout.NoTimeout)


def versioned_lookup_stream(facts: DataFrame, updates: DataFrame, key: str, order: str, value: str,
                            default: str, fact_cols: list[str], out: str | None = None) -> DataFrame:
    """As-of lookup on streams: each fact gets the value its key held when the fact arrived.

    ``facts`` has ``key`` (the lookup key, may be null), ``order`` and
    ``fact_cols``; ``updates`` has ``key``, ``order`` and ``value``. Both share
    one arrival order. They are unioned and grouped by key; in each key's
    state the current value is kept, updates replace it and facts read it, in
    arrival order, so output is never revised. Facts with a null key get
    ``default``.
    """
    out = out or value
    f = facts.select(F.col(key).alias("_k"), F.col(order).alias("_o"), F.lit(False).alias("_is_update"),
                     F.lit(None).cast("string").alias("_v"), *fact_cols)
    u = updates.select(F.col(key).alias("_k"), F.col(order).alias("_o"), F.lit(True).alias("_is_update"),
                       F.col(value).cast("string").alias("_v"),
                       *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols])
    both = f.unionByName(u).withColumn("_k", F.coalesce(F.col("_k"), F.lit("\u0000")))
    fact_schema = ", ".join(f"{c} {facts.schema[c].dataType.simpleString()}" for c in fact_cols)
    out_schema = f"{fact_schema}, {out} string"
    names = [*fact_cols, out]

    def fold(k, pdfs, state: GroupState):
        current, last = (state.get if state.exists else (None, None))
        rows = _ordered_rows(pdfs, ["_o"], None if last is None else (last,))
        if rows.empty:
            return
        is_update = rows["_is_update"].to_numpy(dtype=bool)
        vals = rows["_v"].to_numpy(dtype=object)
        seen = np.empty(len(rows), dtype=object)
        for i in range(len(rows)):
            if is_update[i]:
                current = vals[i]
            seen[i] = current
        facts_only = rows.loc[~is_update, fact_cols].copy()
        got = seen[~is_update]
        facts_only[out] = [default if v is None else v for v in got]
        state.update((current, int(rows["_o"].iloc[-1])))
        yield facts_only[names]

    return both.groupBy("_k").applyInPandasWithState(fold, out_schema, "current string, last_order long", "append",
                                                    GroupStateTimeout.NoTimeout)


def count_windows_stream(stream: DataFrame, kind: str = "tumbling", key: str = "sensor_id", order: str = "seq",
                         value: str = "temp", n: int = 10, slide: int = 2) -> DataFrame:
    """Count windows on a stream; each key keeps its row count and its last ``n - 1`` rows in state.

    ``tumbling``: every full block of ``n`` consecutive rows gives (key, block,
    first and last arrival, value sum); an unfinished block waits in state.
    ``sliding``: every ``slide``-th row gives (arrival, key, row number, rows in
    the window, value sum) over the last ``n`` rows at most. Each sum adds up
    its own rows, as in the batch forms.
    """
    if kind == "tumbling":
        out_schema = f"{key} string, block long, first_{order} long, last_{order} long, sum_{value} double"
    else:
        out_schema = f"{order} long, {key} string, row_no long, n_rows long, sum_{value} double"
    state_schema = "count long, tail_order array<long>, tail_values array<double>"

    def units(v):
        return None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)

    def total(us):
        kept = [u for u in us if u is not None]
        return sum(kept) if kept else None

    def fold(k, pdfs, state: GroupState):
        count, t_order, t_units = (state.get if state.exists else (0, [], []))
        t_order, t_units = list(t_order or []), list(t_units or [])
        last = (t_order[-1],) if t_order else None
        rows = _ordered_rows(pdfs, [order], last)
        out = []
        for o, v in zip(rows[order].tolist(), rows[value].astype("float64").tolist()):
            count += 1
            t_order.append(int(o))
            t_units.append(units(v))
            if kind == "tumbling":
                if count % n == 0:
                    out.append((k[0], count // n - 1, t_order[0], t_order[-1], total(t_units)))
                    t_order, t_units = [], []
            else:
                t_order, t_units = t_order[-n:], t_units[-n:]
                if count % slide == 0:
                    out.append((int(o), k[0], count, len(t_order), total(t_units)))
        if kind != "tumbling":
            t_order, t_units = t_order[-(n - 1):], t_units[-(n - 1):]
        state.update((count, t_order, t_units))
        yield pd.DataFrame.from_records(out, columns=_names(out_schema))

    return stream.groupBy(key).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                     GroupStateTimeout.NoTimeout)
