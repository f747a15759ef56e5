"""A message topic kept in Parquet files, read as a stream with one offset for each topic partition.

The files hold rows like those of ``click_lines``; more may be added at any
time, each with messages of any partitions. A query remembers for each
partition the next offset to read, as it would for a topic on a broker::

    spark.dataSource.register(TopicFiles)
    spark.readStream.format("topic-files").option("path", folder).load()

With ``startingOffsets`` set to ``latest``, a query without a checkpoint starts
behind the messages that are there; ``earliest``, the default, reads them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

Offsets = dict[str, int]
MESSAGES = "line_id bigint, topic string, kafka_partition int, kafka_offset bigint, ingest_ts timestamp, value string"


@dataclass
class Piece(InputPartition):
    """A row group of a file, and the first offset and the end of what to read of each topic partition in it."""

    file: str
    group: int
    ranges: dict[int, tuple[int, int]]


def _offsets_in(file: pq.ParquetFile, group: int) -> dict[int, tuple[int, int]]:
    """The smallest and the largest offset of each topic partition in a row group."""
    about = file.metadata.row_group(group)
    named = {about.column(i).path_in_schema: about.column(i).statistics for i in range(about.num_columns)}
    partition, offset = named["kafka_partition"], named["kafka_offset"]
    if partition and offset and partition.has_min_max and offset.has_min_max and partition.min == partition.max:
        return {partition.min: (offset.min, offset.max)}
    places = file.read_row_group(group, ["kafka_partition", "kafka_offset"]).group_by("kafka_partition")
    found = places.aggregate([("kafka_offset", "min"), ("kafka_offset", "max")]).to_pylist()
    return {row["kafka_partition"]: (row["kafka_offset_min"], row["kafka_offset_max"]) for row in found}


class TopicReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.name = options.get("table", "click_lines")
        self.start = options.get("startingoffsets", options.get("startingOffsets", "earliest"))
        if self.start not in ("earliest", "latest"):
            raise ValueError(f"startingOffsets must be earliest or latest, not {self.start!r}")
        #: Offsets by file and row group. Files do not change, so each is looked into once.
        self.seen: dict[str, list[dict[int, tuple[int, int]]]] = {}

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path) if "://" in self.path else (fs.LocalFileSystem(), self.path)

    def _look(self) -> None:
        store, folder = self._store()
        for info in store.get_file_info(fs.FileSelector(folder, recursive=True)):
            inner = info.path[len(folder.rstrip("/")) + 1 :]
            hidden = any(part.startswith(("_", ".")) for part in inner.split("/"))
            if info.path in self.seen or not info.is_file or hidden or not inner.startswith(self.name):
                continue
            if info.path.endswith(".parquet"):
                with store.open_input_file(info.path) as data:
                    file = pq.ParquetFile(data)
                    self.seen[info.path] = [_offsets_in(file, i) for i in range(file.num_row_groups)]

    def _ends(self) -> Offsets:
        self._look()
        ends: Offsets = {}
        for groups in self.seen.values():
            for group in groups:
                for partition, (_, last) in group.items():
                    ends[str(partition)] = max(ends.get(str(partition), 0), last + 1)
        return ends

    def initialOffset(self) -> Offsets:
        return self._ends() if self.start == "latest" else {}

    def latestOffset(self) -> Offsets:
        return self._ends()

    def partitions(self, start: Offsets, end: Offsets) -> list[Piece]:
        self._look()
        pieces = []
        for path, groups in self.seen.items():
            for i, group in enumerate(groups):
                ranges = {}
                for partition, (first, last) in group.items():
                    low, high = start.get(str(partition), 0), end.get(str(partition), 0)
                    if first < high and last >= low:
                        ranges[partition] = (low, high)
                if ranges:
                    pieces.append(Piece(path, i, ranges))
        return pieces

    def read(self, partition: Piece) -> Iterator[pa.RecordBatch]:
        store, _ = self._store()
        with store.open_input_file(partition.file) as data:
            rows = pq.ParquetFile(data).read_row_group(partition.group, [c.split()[0] for c in MESSAGES.split(", ")])
        offset, at = rows.column("kafka_offset"), rows.column("kafka_partition")
        wanted = pa.array([False] * len(rows))
        for number, (low, high) in partition.ranges.items():
            inside = pc.and_(pc.greater_equal(offset, low), pc.less(offset, high))
            wanted = pc.or_(wanted, pc.and_(pc.equal(at, number), inside))
        rows = rows.filter(wanted)
        time = rows.column("ingest_ts").cast(pa.timestamp("us", "UTC"))
        yield from rows.set_column(rows.schema.get_field_index("ingest_ts"), "ingest_ts", time).to_batches()


class TopicFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topic-files"

    def schema(self) -> str:
        return MESSAGES

    def streamReader(self, schema: StructType) -> TopicReader:
        return TopicReader(dict(self.options))
