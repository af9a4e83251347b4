"""Keyed external stores with idempotent upserts.

``KeyedTableStore`` keeps one row per key in hash buckets. An upsert writes only
the rows it brings, as a change file in each bucket they belong to; readers merge
a bucket's changes into its rows. Per key, the row with the greatest arrival
number wins, so the *last arrival* wins even when its own timestamp is older, and
applying the same batch twice (a replayed micro-batch) changes nothing. A bucket
with many changes is rewritten whole, which leaves all others as they are. A
version becomes visible only once Spark has committed it (its ``_SUCCESS``
marker), so a crash mid-write leaves the previous version in force.

``HashStore`` is the same store shaped like a key-value hash (field, value),
with bulk lookups as a join. ``ClientHash`` sends the same writes and lookups
to a live key-value service (e.g. Redis) through a client made on the
executors, one connection per partition and one round trip per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lookup import maybe_broadcast


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The whole address of a path on its (Hadoop-compatible) file system."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """The numbers n of the complete sub-folders ``<label>=<n>``, in ascending order."""
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    named = [(st.getPath(), st.getPath().getName().partition("=")) for st in fs.listStatus(root) if st.isDirectory()]
    return sorted(int(n) for path, (name, _, n) in named if name == label and n.isdigit() and fs.exists(marker(path, "_SUCCESS")))


class KeyedTableStore:
    """A table with one row per ``key``; the row with the greatest ``order`` wins, and of equal ones the last written.

    ``buckets`` is fixed when the store is first written. A bucket is rewritten
    whole once it has more than ``most_changes`` change files. Rows are dealt to
    buckets by the key, or by a part of it that ``bucket_by`` names. ``place`` may
    turn that part into a whole number, such as a time in seconds: rows are then stored in
    its order, and an update skips files without the numbers that it concerns.
    """

    #: An update that concerns more places than this looks through all rows of the store.
    MOST_PLACES = 2000

    def __init__(self, spark: SparkSession, path: str, key: str, order: str, columns: Sequence[str], buckets: int = 16, most_changes: int = 8,
                 bucket_by: str | None = None, place: Column | None = None):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order
        self.columns, self.buckets, self.most_changes = list(columns), buckets, most_changes
        self.bucket_by = F.col(bucket_by or key)
        self.bucket = F.pmod(F.xxhash64(self.bucket_by), F.lit(buckets))
        self.place = place

    def versions(self) -> dict[int, str]:
        """Committed versions in ascending order, each ``change`` or ``whole``."""
        kinds = {n: kind for kind in ("change", "whole") for n in committed_numbers(self.spark, self.path, kind)}
        return dict(sorted(kinds.items()))

    def parts(self) -> dict[int, list[str]]:
        """Per bucket, the folders that hold its rows now: the last whole version and the changes since."""
        found: dict[int, list[str]] = {}
        for version, kind in self.versions().items():
            fs, root = _fs(self.spark, f"{self.path}/{kind}={version}")
            for st in fs.listStatus(root):
                name, _, bucket = st.getPath().getName().partition("=")
                if name == "_bucket":
                    earlier = [] if kind == "whole" else found.get(int(bucket), [])
                    found[int(bucket)] = [*earlier, f"{self.path}/{kind}={version}/{name}={bucket}"]
        return found

    def _rows(self, folders: Sequence[str], near: DataFrame | None = None, places: Sequence[int] = ()) -> DataFrame:
        """All rows in some folders, or those that share the value that deals out buckets with a row of ``near``.

        ``places`` are those of ``near``, if known. Rows stored without a place are always looked at.
        """
        rows = self.spark.read.parquet(*folders)
        if "_place" in rows.columns:
            rows = (rows.where(F.col("_place").isNull() | F.col("_place").isin(*places)) if places else rows).drop("_place")
        return rows if near is None else rows.join(near.select(self.bucket_by.alias("_near")).distinct(), self.bucket_by.eqNullSafe(F.col("_near")), "left_semi")

    def _merged(self, folders: Sequence[str], near: DataFrame | None = None, places: Sequence[int] = ()) -> DataFrame:
        """The latest row per key in some folders; partial aggregation keeps a hot key's rows from meeting in one task."""
        rows = self._rows(folders, near, places)
        latest = F.max_by(F.struct(*rows.columns), F.struct(self.order, "_version"))
        return rows.groupBy(self.key).agg(latest.alias("_r")).select("_r.*")

    def current(self, near: DataFrame | None = None) -> DataFrame | None:
        """The stored rows with the arrival column, or None when empty. Only buckets with changes are merged.

        With ``near``, only the buckets that its rows would go to are read, and only stored rows that share
        its values of what deals out buckets are merged.
        """
        parts, places = self.parts(), []
        if near is not None and parts:
            place = F.lit(None).cast("long") if self.place is None else self.place
            touched = near.select(self.bucket, place).distinct().limit(self.MOST_PLACES + 1).collect()
            if len(touched) <= self.MOST_PLACES:
                wanted, places = {r[0] for r in touched}, [r[1] for r in touched if r[1] is not None]
                parts = {bucket: folders for bucket, folders in parts.items() if bucket in wanted}
        if not parts:
            return None
        settled = [p[0] for p in parts.values() if len(p) == 1]
        changed = [f for p in parts.values() if len(p) > 1 for f in p]
        tables = ([self._rows(settled, near, places)] if settled else []) + ([self._merged(changed, near, places)] if changed else [])
        return reduce(DataFrame.unionByName, tables).select(self.key, self.order, *self.columns)

    def read(self, with_order: bool = False) -> DataFrame:
        """The stored rows, with the arrival column only when asked for."""
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return cur.select(self.key, *([self.order] if with_order else []), *self.columns)

    def _write(self, rows: DataFrame, kind: str) -> int:
        version = max(self.versions(), default=0) + 1
        dealt = rows.withColumn("_version", F.lit(version)).withColumn("_bucket", self.bucket).repartition(self.buckets, "_bucket")
        if self.place is not None:
            dealt = dealt.withColumn("_place", self.place).sortWithinPartitions("_bucket", "_place")
        dealt.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/{kind}={version}")
        return version

    def upsert(self, batch: DataFrame) -> int:
        """Merge ``batch`` (key, order and columns) into the store; returns the new version. Untouched buckets stay as they are."""
        cols = [self.key, self.order, *self.columns]
        latest = batch.groupBy(self.key).agg(F.max_by(F.struct(*cols), F.col(self.order)).alias("_r")).select("_r.*")
        version = self._write(latest, "change")
        full = [f for folders in self.parts().values() if len(folders) > self.most_changes for f in folders]
        return self._write(self._merged(full).drop("_version"), "whole") if full else version

    def upsert_batches(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function: upsert every micro-batch (replays are harmless)."""
        def run(df: DataFrame, batch_id: int) -> None:
            self.upsert(df)
        return run


class BatchSnapshots:
    """Per-micro-batch snapshots of a small state table, ``batch=<id>`` under one folder.

    A micro-batch reads the snapshot of the latest earlier batch and writes its
    own; a replayed batch reads the same earlier snapshot and overwrites its own
    one, so replays give the same state and the same output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> list[int]:
        return committed_numbers(self.spark, self.path, "batch")

    def before(self, batch_id: int) -> DataFrame | None:
        earlier = [b for b in self.committed() if b < batch_id]
        return self.spark.read.parquet(f"{self.path}/batch={earlier[-1]}") if earlier else None

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


class HashStore(KeyedTableStore):
    """A key-value hash kept as a keyed table of (field, value)."""

    def __init__(self, spark: SparkSession, path: str, order: str = "seq"):
        super().__init__(spark, path, "field", order, ["value"])

    def lookup(self, keys: DataFrame, field: str = "field") -> DataFrame:
        """Bulk lookup: every key with its stored value, null on a miss."""
        cur = self.current()
        k = keys.select(F.col(field).alias("field"))
        if cur is None:
            return k.withColumn("value", F.lit(None).cast("string"))
        return k.join(maybe_broadcast(cur.select("field", "value")), "field", "left")


def hash_values(df: DataFrame, key: str, order: str, parts: Sequence[str], sep: str = "&") -> DataFrame:
    """Rows for a hash: field = key, value = the parts joined by ``sep`` (nulls render as ``null``)."""
    rendered = [F.coalesce(F.col(p).cast("string"), F.lit("null")) for p in parts]
    return df.select(F.col(key).alias("field"), F.col(order), F.concat_ws(sep, *rendered).alias("value"))


class ClientHash:
    """Writes to and reads from a live key-value hash through a client created on each executor.

    ``client_factory`` returns an object with ``hset(name, mapping=...)`` and
    ``hmget(name, keys)`` (the redis-py interface). Writes should carry one
    row per field (reduce first); repeating a write is harmless.
    """

    def __init__(self, client_factory: Callable[[], object], name: str):
        self.client_factory = client_factory
        self.name = name

    def write(self, rows: DataFrame, batch: int = 1000) -> None:
        factory, name = self.client_factory, self.name

        def send(it):
            client = factory()
            pending = {}
            for r in it:
                pending[r["field"]] = r["value"]
                if len(pending) >= batch:
                    client.hset(name, mapping=pending)
                    pending = {}
            if pending:
                client.hset(name, mapping=pending)

        rows.select("field", "value").foreachPartition(send)

    def lookup(self, keys: DataFrame, field: str = "field") -> DataFrame:
        factory, name = self.client_factory, self.name

        def fetch(batches):
            import pandas as pd

            client = factory()
            for pdf in batches:
                fields = pdf["field"].tolist()
                values = client.hmget(name, fields) if fields else []
                decoded = [v.decode() if isinstance(v, bytes) else v for v in values]
                yield pd.DataFrame({"field": fields, "value": decoded})

        return keys.select(F.col(field).alias("field")).mapInPandas(fetch, "field string, value string")
