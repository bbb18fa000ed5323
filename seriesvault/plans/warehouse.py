"""A star-schema warehouse on plain Parquet folders, written run by run.

Parquet tables cannot be updated in place, and overwriting a path that the
same plan reads destroys it. So every write goes to a new version folder,
``<root>/<table>/v=<n>/``, and nothing is ever rewritten:

* A refresh run ``n`` writes its archive rows, calendar and staging under
  version ``n`` and the fact last. The run counts once ``fact/v=<n>`` holds
  Spark's ``_SUCCESS`` marker.
* Readers take the newest committed fact, and only the archive versions of
  committed runs, so a run stopped between its archive and its fact leaves
  nothing visible; rerunning reuses the same version number and replaces the
  orphaned archive folder.
* An archive version marked with a withdrawn run holds the whole archive as it is
  without that run, and stands for all versions before it.
* Dimensions are insert-only, so their newest complete version is always
  safe to read.
* A table that was never written reads as empty with its fixed schema, so
  jobs need not create empty tables first; :meth:`Warehouse.init` does that
  when a warehouse should exist before its first load.

This assumes a single writer per warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesvault import schemas

SUCCESS = "_SUCCESS"
WITHDRAWN = "_withdrawn-"


class Warehouse:
    """Versioned Parquet tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def versions(self, table: str) -> list[int]:
        """Versions of ``table`` whose write completed, ascending."""
        base = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("v=") and self._fs.exists(
                    self._Path(status.getPath(), SUCCESS)):
                found.append(int(name[2:]))
        return sorted(found)

    def committed_runs(self) -> list[int]:
        return self.versions("fact")

    def next_run(self) -> int:
        runs = self.committed_runs()
        return (runs[-1] + 1) if runs else 0

    def init(self) -> None:
        """Create each of the eight tables, empty, unless it already exists."""
        for name, schema in schemas.WAREHOUSE_TABLES.items():
            if name == "fact":
                continue
            if not self.versions(name):
                self.write(name, self.spark.createDataFrame([], schema), 0)
        if not self.committed_runs():
            self.commit_fact(self.spark.createDataFrame([], schemas.FACT), 0)

    def write(self, table: str, df: DataFrame, version: int, **options: str) -> None:
        """Write one version of a table; a rerun of the same version replaces it."""
        df.write.mode("overwrite").options(**options).parquet(self.path(table, version))

    def replace_archive(self, df: DataFrame, run: int, withdrawn: int) -> None:
        """Write the whole archive as it is without the run ``withdrawn``; counts once ``run`` is committed."""
        self.write("archive", df, run)
        self._fs.create(self._Path(self.path("archive", run), f"{WITHDRAWN}{withdrawn}")).close()

    def _withdrawals(self) -> dict[int, int]:
        """Committed archive versions that replace earlier ones, and the run that each took out."""
        found = {}
        for version in set(self.versions("archive")) & set(self.committed_runs()):
            for status in self._fs.listStatus(self._Path(self.path("archive", version))):
                name = status.getPath().getName()
                if name.startswith(WITHDRAWN):
                    found[version] = int(name[len(WITHDRAWN):])
        return found

    def withdrawn_runs(self) -> set[int]:
        return set(self._withdrawals().values())

    def commit_fact(self, fact: DataFrame, run: int) -> None:
        """Write the fact of ``run`` clustered by series; this commits the run."""
        from seriesvault.sources.layout import clustered

        clustered(fact, ["series", "date"]).write.mode("overwrite").parquet(
            self.path("fact", run))

    def read(self, table: str, before: int | None = None, schema: StructType | None = None) -> DataFrame:
        """The current content of ``table``.

        The archive is the union of its versions from committed runs; every
        other table is its newest version (for the fact: newest committed).
        ``before`` ignores versions from that run on, so a rerun never reads
        a folder it is about to replace. ``schema`` asks for other columns than
        usual; those that were never written are NULL.
        """
        schema = schema or schemas.WAREHOUSE_TABLES.get(table)
        limit = (lambda v: v < before) if before is not None else (lambda v: True)
        if table == "archive":
            committed = set(self.committed_runs())
            first = max(filter(limit, self._withdrawals()), default=0)
            paths = [self.path(table, v) for v in self.versions(table)
                     if v in committed and v >= first and limit(v)]
        else:
            versions = [v for v in self.versions(table) if limit(v)]
            paths = [self.path(table, versions[-1])] if versions else []
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no committed version of {table}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) for the eight warehouse tables."""
        from functools import reduce

        from pyspark.sql import functions as F

        parts = [self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count")
                 for name in schemas.WAREHOUSE_TABLES]
        return reduce(DataFrame.unionByName, parts)
