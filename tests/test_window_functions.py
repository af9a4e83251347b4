"""User functions of windows against a plain version, with rows cut into batches anywhere."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators import udf
from tests.test_sliding_windows import SCHEMA, in_windows, made_up_rows


@pytest.mark.parametrize(("size", "slide"), [(10, 2), (10, 4), (10, None), (3, 10)])
@pytest.mark.parametrize("batch", [7, 10_000])
def test_window_functions_of_one_and_of_many_windows(spark, monkeypatch, size, slide, batch):
    monkeypatch.setattr(udf, "SPAN_SLIDES", 16)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = made_up_rows(300)
        df = spark.createDataFrame(rows, SCHEMA).withColumn("at", F.timestamp_seconds("t")).repartition(3)

        def one(key, bounds, own):
            return [(key[0], bounds[0].value // 10**9, len(own["seq"]), int(own["seq"][0]), int(own["seq"][-1]))]

        def many(keys, bounds, own, first):
            ends = np.append(first[1:], len(own["seq"]))
            return [keys[0], bounds[0].astype("datetime64[s]").astype("int64"), ends - first, own["seq"][first], own["seq"][ends - 1]]

        expected = sorted((str(k), start, len(own), own[0][0], own[-1][0]) for (k, start), own in in_windows(rows, size, slide or size).items())
        for fn, together in ((one, False), (many, True)):
            out = udf.window_apply(df, ["k"], "at", size, slide, fn, "k string, start long, n long, first long, last long", order="seq", many=together)
            assert sorted((str(r[0]), *r[1:]) for r in out.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
