"""A message topic kept as a folder of Parquet segments, read as a stream from a chosen position.

``append_records`` publishes records as one new segment, which readers see only
once it is complete. The stream source ``topic_log`` counts its position in
record offsets. Spark checkpoints that position with the query, so a restart goes
on where reading ended, whatever arrived in between. Where the very first start
began is kept in a file of its own: a query that starts at the latest position and
stops before any record came still knows from where on records are new.

A topic with partitions is one folder for each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eventide.sources.stores import committed_numbers

RECORD_SCHEMA = "offset long, value string"


def append_records(records: DataFrame, folder: str) -> None:
    """Publish records (offset, value) as the topic's next segment."""
    spark = records.sparkSession
    number = max(committed_numbers(spark, folder, "segment"), default=0) + 1
    # Overwriting clears what a broken attempt at this same segment left.
    records.select("offset", F.col("value").cast("string")).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/segment={number}")


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path on it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@dataclass
class Stretch(InputPartition):
    """The records of one file from offset ``start`` up to, but not including, ``end``."""

    folder: str
    file: str
    start: int
    end: int


class TopicLogReader(DataSourceStreamReader):
    """Positions are the offset of the next record to read."""

    def __init__(self, folder: str, start: str, positions: str | None):
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        self.folder, self.start, self.positions = folder, start, positions
        self.known: dict[str, list[tuple[str, int, int]]] = {}

    def files(self) -> list[tuple[str, int, int]]:
        """Every file of a complete segment with its least and greatest offset, taken from the file's footer."""
        system, root = _located(self.folder)
        for segment in system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            if segment.path in self.known or system.get_file_info(f"{segment.path}/_SUCCESS").type != fs.FileType.File:
                continue
            found = []
            for file in system.get_file_info(fs.FileSelector(segment.path)):
                if file.base_name.endswith(".parquet") and not file.base_name.startswith((".", "_")):
                    with system.open_input_file(file.path) as opened:
                        footer = pq.read_metadata(opened)
                    at = footer.schema.to_arrow_schema().get_field_index("offset")
                    ranges = [footer.row_group(g).column(at).statistics for g in range(footer.num_row_groups)]
                    if ranges:
                        found.append((file.path, min(r.min for r in ranges), max(r.max for r in ranges)))
            self.known[segment.path] = found
        return [f for segment in self.known.values() for f in segment]

    def initialOffset(self) -> dict:
        if self.positions:
            system, path = _located(self.positions)
            if system.get_file_info(path).type == fs.FileType.File:
                with system.open_input_file(path) as kept:
                    return json.loads(kept.read())
        files = self.files()
        first = {"offset": min((f[1] for f in files), default=0)} if self.start == "earliest" else self.latestOffset()
        if self.positions:
            system.create_dir(path.rsplit("/", 1)[0])
            with system.open_output_stream(path) as kept:
                kept.write(json.dumps(first).encode())
        return first

    def latestOffset(self) -> dict:
        return {"offset": max((f[2] for f in self.files()), default=-1) + 1}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        a, b = start["offset"], end["offset"]
        return [Stretch(self.folder, path, a, b) for path, first, last in self.files() if first < b and last >= a]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        system, _ = _located(partition.folder)
        offset = ds.field("offset")
        wanted = (offset >= partition.start) & (offset < partition.end)
        rows = ds.dataset(partition.file, filesystem=system, format="parquet").to_batches(columns=["offset", "value"], filter=wanted)
        yield from (batch for batch in rows if batch.num_rows)


class TopicLog(DataSource):
    """The stream source: options ``path``, ``start`` (earliest or latest) and ``positions``, a file for the first position."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def streamReader(self, schema) -> TopicLogReader:
        return TopicLogReader(self.options["path"], self.options.get("start", "earliest"), self.options.get("positions"))


def topic_stream(spark: SparkSession, folder: str, start: str = "earliest", positions: str | None = None) -> DataFrame:
    """The topic's records (offset, value) as a stream. A start at the latest position needs a ``positions`` file.

    Micro-batches cover ranges of offsets that don't overlap, so redelivered
    records can only meet within a batch; drop them there.
    """
    if start == "latest" and not positions:
        raise ValueError("a start at the latest position needs a file that keeps it")
    spark.dataSource.register(TopicLog)
    options = {"path": folder, "start": start} | ({"positions": positions} if positions else {})
    return spark.readStream.format("topic_log").options(**options).load()
