"""The topic source's positions and the keyed store's change files, on made-up rows."""

from __future__ import annotations

from eventide.plans import companies
from eventide.sources import topic_log
from eventide.sources.stores import KeyedTableStore
from eventide.tables import read_table


def test_positions_start_at_the_end_and_are_kept(spark, tmp_path):
    folder, kept = str(tmp_path / "topic"), str(tmp_path / "start" / "position.json")
    topic_log.append_records(spark.createDataFrame([(5, "a"), (6, "b")], "offset long, value string"), folder)
    assert topic_log.TopicLogReader(folder, "latest", kept).initialOffset() == {"offset": 7}
    topic_log.append_records(spark.createDataFrame([(6, "b"), (8, "c"), (9, "d")], "offset long, value string"), folder)
    reader = topic_log.TopicLogReader(folder, "latest", kept)  # a restart before any record was read
    assert (reader.initialOffset(), reader.latestOffset()) == ({"offset": 7}, {"offset": 10})
    assert topic_log.TopicLogReader(folder, "earliest", None).initialOffset() == {"offset": 5}
    rows = [r for part in reader.partitions({"offset": 7}, {"offset": 9}) for batch in reader.read(part) for r in batch.to_pylist()]
    assert rows == [{"offset": 8, "value": "c"}]


def test_an_upsert_writes_only_the_buckets_it_touches(spark, tmp_path):
    store = KeyedTableStore(spark, str(tmp_path / "store"), "k", "seq", ["v"], buckets=8, most_changes=3)
    store.upsert(spark.range(500).selectExpr("id AS k", "id AS seq", "0 AS v"))
    for step in range(1, 6):
        store.upsert(spark.createDataFrame([(7, 1000 + step, step)], "k long, seq long, v int"))
    folders = {p.name: len(list(p.glob("_bucket=*"))) for p in (tmp_path / "store").iterdir()}
    assert folders.pop("change=1") == 8 and set(folders.values()) == {1}
    assert sum(name.startswith("whole=") for name in folders) == 1
    assert {r.k: r.v for r in store.read().collect()} == {k: 5 if k == 7 else 0 for k in range(500)}


def test_a_second_correction_finds_nothing(spark, small_dir, tmp_path):
    store = companies.store_enriched(spark, small_dir, str(tmp_path / "enriched"))
    cities = read_table(spark, small_dir, "city_codes")
    assert companies.correct_city_names(store, cities).count() > 0
    assert companies.correct_city_names(store, cities).count() == 0
