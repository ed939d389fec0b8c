"""Tables that several jobs and streams add to, where each addition counts once and as a whole.

A ledger is a folder of Parquet parts and a numbered list of manifests.  A commit first writes its
rows as a new part, then the next manifest, which names the folders that make up the table
from then on.  Readers take the newest manifest, so they see all rows of a commit or
none; a job that fails before the manifest leaves a part that nobody reads.

A commit can replace whole partitions, such as the months in which entries changed.  All other
partitions keep their files.  A manifest also names the last batch committed by each feed: a micro-batch
that is replayed after a failure finds its own number there and adds nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_name(*columns: str) -> Column:
    """The name of the partition that holds a row, by the table's partition columns (``month=2024-03-01``)."""
    values = (F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for name in columns)
    return F.concat_ws("/", *values)


@dataclass(frozen=True)
class Manifest:
    """One state of a ledger: its folders, each feed's last batch, and the largest row id ever given."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    feeds: dict[str, int] = field(default_factory=dict)
    largest_id: int = 0


class Ledger:
    """The table at ``path`` with ``schema``, stored by the columns ``partitions``, which end the schema.

    ``id_column`` names a column of unique numbers that writers continue, if there is one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partitions: Iterable[str] = (), id_column: str | None = None):
        self.spark, self.path, self.schema, self.partitions, self.id_column = spark, path.rstrip("/"), schema, list(partitions), id_column
        hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._last_read: tuple[int, DataFrame] | None = None

    def _manifest_path(self, number: int):
        return self._path(f"{self.path}/manifests/{number}.json")

    def manifest(self) -> Manifest:
        """The newest manifest.  Numbers have no gaps, so a few looks find the last one however many there are."""
        exists = lambda number: self._fs.exists(self._manifest_path(number))
        if not exists(1):
            return Manifest()
        last = 1
        while exists(last * 2):
            last *= 2
        step = last // 2
        while step:
            last += step if exists(last + step) else 0
            step //= 2
        return self._stored_manifest(last)

    def _stored_manifest(self, number: int) -> Manifest:
        stream = self._fs.open(self._manifest_path(number))
        try:
            return Manifest(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """The rows of the newest or a given manifest.  Its files are listed once, however often it is read."""
        manifest = manifest or self.manifest()
        if not self._last_read or self._last_read[0] != manifest.number:
            self._last_read = manifest.number, self._rows(manifest.folders)
        return self._last_read[1]

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths).select(self.schema.names)

    def changes(self, since: int, until: int) -> DataFrame:
        """The rows gained (``change`` 1) and lost (-1) between two manifests; 0 is the empty table before the first.

        Rows of a partition that was written again are both.  Folders that belong to both manifests are not read.
        """
        old, new = (set(self._stored_manifest(number).folders if number else ()) for number in (since, until))
        gained, lost = self._rows(sorted(new - old)), self._rows(sorted(old - new))
        return gained.withColumn("change", F.lit(1)).unionByName(lost.withColumn("change", F.lit(-1)))

    def committed(self, feed: str, batch: int) -> bool:
        return self.manifest().feeds.get(feed, -1) >= batch

    def _written(self, folder: str, levels: int) -> list[str]:
        """Folders ``levels`` below a part, relative to the data folder."""
        if not levels:
            return [folder]
        below = self._fs.listStatus(self._path(f"{self.path}/data/{folder}"))
        names = [status.getPath().getName() for status in below if status.isDirectory()]
        return [leaf for name in names if "=" in name for leaf in self._written(f"{folder}/{name}", levels - 1)]

    def commit(
        self, rows: DataFrame, feed: str | None = None, batch: int = 0, replaced: Iterable[str] | None = None, in_place: bool = False
    ) -> Manifest:
        """Add ``rows``; with ``replaced``, instead of what the partitions of these names hold (``month=2024-03-01``).

        The name of a table without partitions is empty.  ``in_place`` tells that the rows come straight from this
        table's files, without a shuffle.  Each file holds one partition, so they are written as they lie.  Fails if another
        job has committed meanwhile: the caller then has to decide on the new state again.
        """
        old = self.manifest()
        part = f"part={uuid.uuid4().hex}"
        path = f"{self.path}/data/{part}"
        rows = rows.select(self.schema.names)
        if self.partitions and not in_place:
            rows = rows.hint("rebalance", *self.partitions)
        rows.write.partitionBy(*self.partitions).parquet(path)
        gone = set(replaced or ())
        kept = [folder for folder in old.folders if folder.partition("/")[2] not in gone]
        largest = old.largest_id
        if self.id_column:
            written = self.spark.read.schema(self.schema).parquet(path).agg(F.max(self.id_column)).first()[0]
            largest = max(largest, written or 0)
        feeds = old.feeds | ({feed: batch} if feed else {})
        new = Manifest(old.number + 1, [*kept, *self._written(part, len(self.partitions))], feeds, largest)
        self._publish(new)
        return new

    def _publish(self, manifest: Manifest) -> None:
        """Write a manifest under a name of its own, then move it to its number in one step."""
        target = self._manifest_path(manifest.number)
        draft = self._path(f"{self.path}/manifests/draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(asdict(manifest)).encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"another job has changed the table at {self.path}")
