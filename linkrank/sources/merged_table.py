"""A stored table that batches of changed rows keep current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINK_SCHEMA = "src string, dst string, links bigint, last struct<event_time: timestamp, event_id: bigint, action: string>"


class MergedTable:
    """One row per key in a folder, brought up to date by numbered batches.

    ``combine`` holds an aggregate for each value column.  It must not matter to them
    in which order rows come or whether a row comes twice (as with a maximum), so late
    and repeated changes do no harm.

    ``changes/batch=<n>`` holds the rows of batch n; a batch that is run again replaces
    its folder.  Every ``merge_every`` batches all rows are merged into a new
    ``merged/upto=<n>``, and later reads start there.  Only folders that Spark has marked
    complete count, so a job that is stopped while it merges loses and repeats nothing.
    The last two merged tables stay, with all changes after the older one: readers that
    are under way and batches that are run again still find their rows.  Older folders
    are removed if this object wrote them, and otherwise stay unread.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], combine: dict[str, Column],
                 merge_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.combine = combine
        self.merge_every = merge_every
        self._written: set[str] = set()

    def _complete(self, kind: str) -> list[int]:
        """Numbers of the finished folders of a kind, in order."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}=*/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(int(status.getPath().getParent().getName().partition("=")[2]) for status in found or [])

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{folder}")
        self._written.add(folder)

    def is_loaded(self) -> bool:
        return bool(self._complete("merged/upto"))

    def load(self, rows: DataFrame) -> None:
        """The rows before the first batch; a table that has rows already stays as it is."""
        if not self.is_loaded():
            self._save(rows, "merged/upto=-1")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store the changes of a batch, and merge the table when it is time."""
        self._save(rows, f"changes/batch={batch}")
        if batch - max(self._complete("merged/upto"), default=-1) >= self.merge_every:
            self.merge(batch)

    def merge(self, batch: int) -> None:
        """Merge all changes up to a batch, then remove what no reader needs any more."""
        if batch not in self._complete("merged/upto"):
            self._save(self.read(batch), f"merged/upto={batch}")
        oldest = self._complete("merged/upto")[-2:][0]
        for folder in sorted(self._written):
            kind, _, number = folder.partition("=")
            if int(number) < oldest or (kind == "changes/batch" and int(number) == oldest):
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(folder)

    def read(self, upto: int | None = None) -> DataFrame:
        """The table after all finished batches, or after those up to a number."""
        merged = [n for n in self._complete("merged/upto") if upto is None or n <= upto][-1:]
        batches = [n for n in self._complete("changes/batch") if (upto is None or n <= upto) and n > max(merged, default=-1)]
        folders = [f"{self.path}/merged/upto={n}" for n in merged] + [f"{self.path}/changes/batch={n}" for n in batches]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        if not batches:
            return rows
        return rows.groupBy(*self.keys).agg(*[value.alias(name) for name, value in self.combine.items()])


def link_table(spark: SparkSession, path: str, merge_every: int = 16) -> MergedTable:
    """A link table by ``src, dst``: the link's count in the crawl and its latest observation.

    Dropped links keep their row, since an older observation may still arrive.
    """
    combine = {"links": F.max("links"), "last": F.max("last")}
    return MergedTable(spark, path, LINK_SCHEMA, ["src", "dst"], combine, merge_every)
