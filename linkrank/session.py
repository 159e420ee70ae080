"""Session helpers shared by the iterative and streaming jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    Iterative jobs cut their lineage with tables written here (see
    :class:`TableStash`) and streams keep their progress here, so that a lost
    executor never forces a recomputation from round 0.  On a cluster the
    folder must be shared storage named by ``spark.checkpoint.dir``; it is read
    from the session and never replaced.  Only a local-mode session without
    the setting (tests, a laptop) gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "checkpoint folder on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-ckpt-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the session's checkpoint root."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to co-partition loop state."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffling_into(spark: SparkSession, partitions: int):
    """Jobs started inside shuffle into ``partitions`` partitions."""
    before = shuffle_partitions(spark)
    if partitions != before:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        yield
    finally:
        if partitions != before:
            spark.conf.set("spark.sql.shuffle.partitions", before)


class TableStash:
    """Bucketed Parquet tables written under the checkpoint folder.

    Iterative jobs store each round here instead of in checkpointed RDDs:
    a table bucketed on the join key keeps its hash partitioning when read
    back (a checkpointed DataFrame does not under adaptive execution), so a
    round joins the rank state to the edges, and the summed contributions to
    the state, without an exchange.  The files live in the shared checkpoint
    folder and survive the loss of any executor.  Table names are unique per
    stash; :meth:`discard` removes a table this stash wrote, files included.
    They are compressed with zstd, which page ids need: other codecs find no repeats in them.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or shuffle_partitions(spark)
        self.tag = uuid.uuid4().hex[:12]
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/linkrank-{self.tag}"
        self._paths: dict[str, str] = {}

    def fit_buckets(self, rows: int, per_bucket: int) -> None:
        """Give later tables only the buckets that ``rows`` need, but one for every core.

        A task that holds more rows adds up more of them before a shuffle.
        """
        needed = max(-(-rows // per_bucket), self.spark.sparkContext.defaultParallelism)
        self.buckets = min(self.buckets, needed)

    def save(self, df, name: str, by: list[str], spread: bool = False):
        """Write ``df`` bucketed by ``by`` and return it read back as a table.

        ``spread`` first deals the rows by bucket, for input that is not partitioned
        so already; else each task would write a file for every bucket.  With no
        ``by`` the table has no buckets.
        """
        table = f"linkrank_{self.tag}_{name}"
        path = f"{self.root}/{name}"
        if spread:
            df = df.repartition(self.buckets, *by)
        out = df.write.bucketBy(self.buckets, *by) if by else df.write
        out = out.mode("errorifexists").option("compression", "zstd").option("path", path)
        with _shuffling_into(self.spark, self.buckets if by and not spread else shuffle_partitions(self.spark)):
            out.saveAsTable(table)
        self._paths[table] = path
        return self.spark.table(table)

    def discard(self, name: str) -> None:
        """Drop a table written by this stash and delete its files."""
        table = f"linkrank_{self.tag}_{name}"
        path = self._paths.pop(table, None)
        if path is None:
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def discard_all(self) -> None:
        """Drop every table that this stash wrote and still holds."""
        for table in list(self._paths):
            self.discard(table.removeprefix(f"linkrank_{self.tag}_"))
