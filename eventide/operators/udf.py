"""User functions run per key or per window on the executors.

* ``keyed_fold``: an ordered fold per key with user state, emitting zero or
  more rows per input row. Rows are hash-partitioned by key and sorted by
  arrival within each partition, then streamed through the fold in Arrow
  batches: a key's rows are never gathered in memory at once. A general fold
  is sequential within a key, so one key is handled by one task; for an
  associative fold use ``eventide.operators.scan.prefix_scan``, which splits
  hot keys.
* ``window_apply``: a user function sees the key, the window bounds and all
  rows of one window (a group bounded by the window length) as numpy arrays,
  one window or many at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import scan


def _columns(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def keyed_fold(df: DataFrame, key: str, order: str, step: Callable[[object, dict], tuple[object, list]],
               initial: Callable[[], object], out_schema: str, partitions: int | None = None) -> DataFrame:
    """Run ``step(state, row) -> (state, [output tuples])`` over each key's rows in ``order``."""
    cols = _columns(out_schema)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    staged = df.repartition(n, key).sortWithinPartitions(key, order)

    def run(batches):
        current, state = object(), None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                if rec[key] != current:
                    current, state = rec[key], initial()
                state, emitted = step(state, rec)
                out.extend(emitted)
            yield pd.DataFrame(out, columns=cols)

    return staged.mapInPandas(run, out_schema)


#: Slides that one group of rows spans; windows that reach beyond it get the rows they need in both groups.
SPAN_SLIDES = 4096


def window_apply(df: DataFrame, keys: Sequence[str], time: str, size_s: int, slide_s: int | None, fn: Callable, out_schema: str,
                 order: str | None = None, many: bool = False) -> DataFrame:
    """Call ``fn(key, (start, end), rows)`` once per key and epoch-aligned time window with rows.

    ``time`` is a timestamp column; windows are ``[start, start + size_s)``
    every ``slide_s`` seconds (tumbling when ``slide_s`` is None), so each row
    is in ``size_s / slide_s`` windows. Empty windows are not called.
    ``rows`` maps each input column to a numpy array of the window's rows,
    sorted by ``order`` (by ``time`` if it is not given); ``fn`` returns output tuples matching ``out_schema``.

    With ``many``, one call of ``fn(keys, (starts, ends), rows, at)`` handles many windows, for functions that numpy
    can run over all of them together: window ``i`` has the key values ``keys[...][i]`` and the bounds ``starts[i]``
    and ``ends[i]``, and its rows are those from ``at[i]`` up to ``at[i + 1]`` (to the end, for the last). ``fn``
    then returns an array per output column.

    Rows are shuffled once, by key and a span of time, and come in order of
    time. A task copies them into their windows batch by batch and keeps only rows of windows
    that are still open, so it holds at most ``size_s`` seconds of one key beside a batch.
    """
    slide_us, size_us = (slide_s or size_s) * 1_000_000, size_s * 1_000_000
    copies = -(-size_us // slide_us)
    at = F.floor(F.unix_micros(F.col(time)) / slide_us)
    spans = F.explode(F.sequence(F.floor((at - (copies - 1)) / SPAN_SLIDES), F.floor(at / SPAN_SLIDES)))
    group = [*keys, "_span"]
    staged = df.withColumn("_us", F.unix_micros(F.col(time))).withColumn("_span", spans).repartition(scan.tasks(df), *group).sortWithinPartitions(*group, "_us")
    cols, data_cols = _columns(out_schema), list(df.columns)

    def results(rows: pd.DataFrame, number: np.ndarray, opened: int | None, closed: int | None) -> pd.DataFrame | None:
        """Of the windows of some rows, those that start at ``opened`` or later in the first group, and before ``closed`` in the last."""
        last, span, us = rows["_us"].to_numpy() // slide_us, rows["_span"].to_numpy(), rows["_us"].to_numpy()
        picked, codes = [], []
        for k in range(copies):
            start = last - k
            inside = (start // SPAN_SLIDES == span) & (start * slide_us + size_us > us)
            if opened is not None:
                inside &= (number > 0) | (start >= opened)
            if closed is not None:
                inside &= (number < number[-1]) | (start < closed)
            picked.append(np.flatnonzero(inside))
            codes.append((number * SPAN_SLIDES + start % SPAN_SLIDES)[picked[-1]])
        take, code = np.concatenate(picked), np.concatenate(codes)
        if not len(take):
            return None
        place = np.empty(len(rows), dtype=np.int64)
        place[rows[order or time].reset_index(drop=True).sort_values(kind="stable", na_position="first").index.to_numpy()] = np.arange(len(rows))
        sort = np.lexsort((place[take], code))
        take, code = take[sort], code[sort]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        arrays = {c: rows[c].to_numpy()[take] for c in data_cols}
        starts = (span[take[first]] * SPAN_SLIDES + code[first] % SPAN_SLIDES) * slide_us
        if many:
            bounds = starts.astype("datetime64[us]"), (starts + size_us).astype("datetime64[us]")
            return pd.DataFrame(dict(zip(cols, fn(tuple(arrays[k][first] for k in keys), bounds, arrays, first))))
        out = []
        for a, b, start in zip(first.tolist(), [*first[1:].tolist(), len(take)], starts.tolist()):
            bounds = pd.Timestamp(start, unit="us"), pd.Timestamp(start + size_us, unit="us")
            out.extend(fn(tuple(arrays[k][a] for k in keys), bounds, {c: v[a:b] for c, v in arrays.items()}))
        return pd.DataFrame.from_records(out, columns=cols) if out else None

    def run(batches):
        carry, opened = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            rows = pdf if carry is None else pd.concat([carry, pdf], ignore_index=True)
            number = _group_numbers(rows, group)
            # Windows of the last group that end after its last row may get more rows from the next batch.
            closed = (int(rows["_us"].iloc[-1]) - size_us) // slide_us + 1
            out = results(rows, number, opened, closed)
            if out is not None:
                yield out
            opened = closed
            open_rows = (number == number[-1]) & (rows["_us"].to_numpy() >= opened * slide_us)
            open_rows[-1] = True  # it tells whether the next batch goes on with this group
            carry = rows[open_rows].reset_index(drop=True)
        if carry is not None:
            out = results(carry, _group_numbers(carry, group), opened, None)
            if out is not None:
                yield out

    return staged.mapInPandas(run, out_schema)


def _group_numbers(rows: pd.DataFrame, group: Sequence[str]) -> np.ndarray:
    """Numbers from 0 for the groups of sorted rows; missing key values are equal."""
    change = np.zeros(len(rows), dtype=bool)
    for g in group:
        a = rows[g].to_numpy()
        change[1:] |= (a[1:] != a[:-1]) & ~(pd.isna(a[1:]) & pd.isna(a[:-1]))
    return np.cumsum(change)
