"""Tables as Parquet folders on shared storage.

A ``Warehouse`` is one root folder. Table ``schema.name`` lives in
``root/schema/name``; the checkpoints of the streams that feed it live in
``root/_checkpoints/schema/name/<source>``. Two kinds of table exist:

* append-only tables (landing tables and stream outputs), plain Parquet
  folders that only ever gain files;
* recomputed tables, replaced as a whole by a batch job. Each replacement is
  written as a new ``snapshot=<token>`` subfolder; once it is committed its
  token is appended to the table's ``_snapshots`` log, and readers take the
  latest logged token. A replacement never deletes what an earlier run wrote,
  a reader never sees a half-written snapshot, and finding the latest one
  reads the small log instead of listing every data file.

``recreate`` starts tables afresh in place: their names point at new, empty
folders with new stream checkpoints, logged in ``root/_generations``. What the
old folders hold is left for the owner of the storage to clear.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import checkpoint_root

SNAPSHOT = "snapshot"
SNAPSHOT_LOG = "_snapshots"
GENERATION_LOG = "_generations"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _new_token() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Named tables and stream checkpoints under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._generations: dict[str, str] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse under the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/strata/{label}-{_new_token()}")

    # -- addressing -------------------------------------------------------
    def _folder(self, table: str) -> str:
        """``schema/name``, with the generation of a table that was recreated."""
        if self._generations is None:
            try:
                log = self.spark.read.parquet(f"{self.root}/{GENERATION_LOG}")
                self._generations = dict(log.groupBy("table").agg(F.max("token")).collect())
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._generations = {}
        folder = table.replace(".", "/", 1)
        return f"{folder}-{self._generations[table]}" if table in self._generations else folder

    def path(self, table: str) -> str:
        return f"{self.root}/{self._folder(table)}"

    def checkpoint(self, table: str, source: str = "main") -> str:
        return f"{self.root}/_checkpoints/{self._folder(table)}/{source}"

    # -- reading ----------------------------------------------------------
    def exists(self, table: str) -> bool:
        """True if the table folder exists. Only a missing folder is absence;
        any other failure to read it propagates."""
        try:
            self.spark.read.parquet(self.path(table))
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def has_started(self, table: str, source: str = "main") -> bool:
        """True if a stream from ``source`` into the table has ever been started."""
        try:
            self.spark.read.text(f"{self.checkpoint(table, source)}/metadata")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def _latest_snapshot(self, table: str) -> str | None:
        try:
            log = self.spark.read.parquet(f"{self.path(table)}/{SNAPSHOT_LOG}")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return log.agg(F.max("token")).first()[0]

    def is_snapshot_table(self, table: str) -> bool:
        return self._latest_snapshot(table) is not None

    def snapshot_path(self, table: str) -> str:
        """Folder of the latest snapshot of a recomputed table."""
        return f"{self.path(table)}/{SNAPSHOT}={self._latest_snapshot(table)}"

    def read(self, table: str) -> DataFrame:
        """Current content: the latest snapshot of a recomputed table, or all
        committed files of an append-only one."""
        token = self._latest_snapshot(table)
        if token is not None:
            return self.spark.read.parquet(f"{self.path(table)}/{SNAPSHOT}={token}")
        return self.spark.read.parquet(self.path(table))

    def stream(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read an append-only table as a stream of newly committed files."""
        if schema is None:
            schema = self.read(table).schema
        return self.spark.readStream.schema(schema).parquet(self.path(table))

    # -- catalog ----------------------------------------------------------
    def register(self, table: str, comment: str = "") -> str:
        """Name ``schema.name`` in the session catalog as an external Parquet
        table over the table's current content (the latest snapshot of a
        recomputed table), so ``spark.table(...)`` and SQL can read it.
        Re-registering points the name at the new content; dropping the old
        name never deletes data, as the table is external."""
        schema, _ = table.split(".", 1)
        location = self.snapshot_path(table) if self.is_snapshot_table(table) else self.path(table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{self.root}/_catalog/{schema}'")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(table, path=location, source="parquet", description=comment)
        return table

    # -- writing ----------------------------------------------------------
    def recreate(self, *tables: str) -> None:
        """Start ``tables`` afresh: from now on they don't exist until they are
        written, and streams into them begin again. Other open ``Warehouse``
        objects of the same root see it when they are opened anew."""
        token = _new_token()
        self.spark.createDataFrame([(t, token) for t in tables], "table string, token string").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/{GENERATION_LOG}")
        self._generations = None

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Replace a recomputed table with ``df`` (new snapshot) and return
        the stored result."""
        token = _new_token()
        target = f"{self.path(table)}/{SNAPSHOT}={token}"
        df.write.parquet(target)
        self.spark.createDataFrame([(token,)], "token string").coalesce(1).write.mode("append").parquet(
            f"{self.path(table)}/{SNAPSHOT_LOG}"
        )
        return self.spark.read.parquet(target)

    def append(self, df: DataFrame, table: str) -> None:
        """Append the rows of ``df`` to an append-only table by column name."""
        df.write.mode("append").parquet(self.path(table))

    def create_empty(self, table: str, schema: StructType) -> None:
        """Create an append-only table with ``schema`` unless it exists."""
        if not self.exists(table):
            self.spark.createDataFrame([], schema).write.parquet(self.path(table))

    def start_stream(self, df: DataFrame, table: str, source: str = "main", foreach_batch=None):
        """Start a stream over everything available now into ``table``.

        Progress is kept in the table's checkpoint for ``source``, so a later
        run picks up exactly where this one stopped; a stopped or failed run
        is retried from its last committed batch without loss or repeats.
        """
        writer = df.writeStream.option(
            "checkpointLocation", self.checkpoint(table, source)
        ).trigger(availableNow=True)
        if foreach_batch is not None:
            return writer.foreachBatch(foreach_batch).start()
        return writer.format("parquet").outputMode("append").start(self.path(table))

    def run_streams(self, streams: list[tuple]) -> None:
        """Run independent streams (the arguments of ``start_stream``) side by side
        to completion; the first failure is raised after all have stopped."""
        queries = [(self.start_stream(*stream), stream[1]) for stream in streams]
        failure = None
        for query, table in queries:
            try:
                query.awaitTermination()
            except Exception as err:  # surface after the others have finished
                failure = failure or err
            self.spark.catalog.refreshByPath(self.path(table))
        if failure is not None:
            raise failure

    def run_stream(self, df: DataFrame, table: str, source: str = "main", foreach_batch=None) -> None:
        """Run one stream to completion (see ``start_stream``)."""
        query = self.start_stream(df, table, source, foreach_batch)
        query.awaitTermination()
        self.spark.catalog.refreshByPath(self.path(table))
