"""The severity model is fitted where the texts lie; texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from eventide.llm import toxicity


def test_only_typical_features_of_labelled_texts_reach_the_driver(spark, monkeypatch):
    # Made-up texts in which an invented word stands for insults.
    texts = [(i, f"sun rain hill{i} " + "grobnik " * (i % 3)) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("toxic"))
    expected = toxicity.fit([(t, i % 3 > 0) for i, t in texts])
    collected, collect = [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: collected.extend(rows := collect(df)) or rows)
    model = toxicity.severity_model(docs, labels)
    assert expected.weights and model.weights == pytest.approx(expected.weights) and model.thresholds == pytest.approx(expected.thresholds)
    assert collected and not any("hill" in str(r) for r in collected)
