"""Writing tables under a shared root and publishing them together.

Every run of a job writes its tables to a fresh folder
``<root>/<dataset>/runs/<run_id>/<table>``.  Nothing there is visible to
readers until the run is *published*: a commit record naming the run is
appended to ``<root>/<dataset>/_commits``.  Readers take the run committed
last, so a job that stops midway leaves the previous tables in place and a
rerun simply writes a new run.  Several tables therefore appear together or
not at all.

Published tables are also registered by name in the session catalog, in a
database per dataset, so they can be read with ``spark.table``.  Those names
are switched one after another; :meth:`Store.table` goes by the commit record
and never mixes runs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import new_run_id, shared_dir

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("schema", T.StringType()),
])


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blank_mark(column: str) -> str:
    """The column that tells empty values of a partition column from NULLs; Spark stores both alike."""
    return f"_{column}_blank"


def partitioned_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows and columns of ``schema`` from partitioned files that may hold marks of empty values.

    Empty values are restored in a branch of their own, which reads only the
    NULL partition; in the other, the column stays the bare partition column,
    so any later filter on it skips partitions too.
    """
    marks = [f.name for f in schema if f.name.startswith("_") and f.name.endswith("_blank")]
    rows = spark.read.schema(schema).parquet(path)
    for mark in marks:
        column = mark.removeprefix("_").removesuffix("_blank")
        kept = rows.where(F.col(column).isNotNull() | F.col(mark).isNull())
        blank = rows.where(F.col(column).isNull() & F.col(mark)).withColumn(column, F.lit(""))
        rows = kept.unionByName(blank)
    return rows.select(*[f.name for f in schema if f.name not in marks])


@dataclass
class TableSpec:
    """How to lay out one written table."""

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()      # hash-partition the rows on these columns before writing
    sort_by: Sequence[str] = ()         # sort rows within each written file
    range_by: Sequence[str] = ()        # range-partition the rows (sorted clustering)
    num_files: int | None = None


@dataclass
class Run:
    """One run of a job writing into a dataset."""

    store: "Store"
    dataset: str
    run_id: str = field(default_factory=new_run_id)
    written: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)  # of tables for partitioned_rows
    views: dict[str, str] = field(default_factory=dict)             # SQL behind names that are views

    @property
    def folder(self) -> str:
        return f"{self.store.dataset_dir(self.dataset)}/runs/{self.run_id}"

    def write(self, df: DataFrame, table: str, spec: TableSpec | None = None) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back from storage."""
        spec = spec or TableSpec()
        path = f"{self.folder}/{table}"
        out = df
        n = spec.num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if spec.range_by:
            out = out.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in spec.range_by])
        elif spec.cluster_by:
            out = out.repartition(n, *spec.cluster_by)
        elif spec.partition_by:
            # Range bounds on the partition columns followed by the sort columns
            # split one very large partition value over several tasks instead
            # of sending all of it to one writer.
            keys = [*spec.partition_by, *spec.sort_by]
            out = out.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in keys])
        if spec.sort_by:
            out = out.sortWithinPartitions(*[F.col(c).asc_nulls_last()
                                             for c in [*spec.partition_by, *spec.sort_by]])
        writer = out.write.mode("overwrite").format("parquet")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.save(path)
        self.written[table] = path
        back = df.sparkSession.read.schema(df.schema).parquet(path) if not spec.partition_by \
            else df.sparkSession.read.parquet(path)
        return back.select(*df.columns)

    def read(self, table: str) -> DataFrame:
        return self.store.spark.read.parquet(self.written[table])

    def publish(self, row_counts: Mapping[str, int], source: str | None = None) -> None:
        """Make every table written by this run visible, in one commit record.

        ``source`` names the input that the tables were made from.
        """
        self.store.commit(self, row_counts, source)

    def catalog_name(self, table: str) -> str:
        """A name for this run's own copy of ``table``; the published name becomes a view of it."""
        return f"{self.store.database(self.dataset)}.{table}_{re.sub(r'[^0-9A-Za-z]', '_', self.run_id)}"


class Store:
    """A warehouse root holding datasets of published tables."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_dir(spark) + "/warehouse").rstrip("/")

    def dataset_dir(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def database(self, dataset: str) -> str:
        return f"reelhouse_{dataset}"

    def new_run(self, dataset: str) -> Run:
        return Run(self, dataset)

    def commit(self, run: Run, row_counts: Mapping[str, int], source: str | None = None) -> None:
        commit_id = new_run_id()
        rows = [(run.run_id, name, run.written[name], int(count), commit_id, source,
                 run.schemas[name].json() if name in run.schemas else None) for name, count in row_counts.items()]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.dataset_dir(run.dataset)}/_commits"))
        for name in row_counts:
            if name in run.views:
                self.register_view(run.dataset, name, run.views[name])
            else:
                self.register(run.dataset, name, run.written[name])

    def commits(self, dataset: str) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.dataset_dir(dataset)}/_commits")

    def _latest(self, dataset: str) -> list:
        """The commit record of the run committed last: one row per table."""
        try:
            log = self.commits(dataset).withColumn("commit_id", F.coalesce("commit_id", "run_id"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # no commit yet
        latest = log.agg(F.max("commit_id")).first()[0]
        return log.where(F.col("commit_id") == latest).collect()

    def current(self, dataset: str) -> dict[str, tuple[str, int]]:
        """Path and row count of every table of the run committed last."""
        return {r.table_name: (r.path, r.row_count) for r in self._latest(dataset)}

    def source(self, dataset: str) -> str | None:
        """The input that the published tables were made from, if it was recorded."""
        return next((r.source for r in self._latest(dataset)), None)

    def tables_from(self, dataset: str, source: str, build: Callable[[], object]) -> dict[str, DataFrame]:
        """The published tables by name, if they were made from ``source``; else ``build`` makes and publishes them first."""
        if self.source(dataset) != source:
            build()
        return {r.table_name: self._rows(r) for r in self._latest(dataset)}

    def _rows(self, record) -> DataFrame:
        if record.schema:
            return partitioned_rows(self.spark, record.path, T.StructType.fromJson(json.loads(record.schema)))
        return self.spark.read.parquet(record.path)

    def read(self, dataset: str, table: str) -> DataFrame:
        for record in self._latest(dataset):
            if record.table_name == table:
                return self._rows(record)
        raise KeyError(f"{dataset}.{table} has not been published")

    def create_database(self, dataset: str) -> str:
        db = self.database(dataset)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION {quoted(self.dataset_dir(dataset) + '/_db')}")
        return db

    def register_view(self, dataset: str, table: str, query: str) -> None:
        """Make the catalog name ``reelhouse_<dataset>.<table>`` a view; an earlier view is replaced in one step."""
        name = f"{self.create_database(dataset)}.{table}"
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def register(self, dataset: str, table: str, path: str) -> None:
        """Point the catalog name ``reelhouse_<dataset>.<table>`` at ``path``.

        The partitions of a partitioned table keep their own paths, so its
        entry is made anew; the files of the earlier run stay.
        """
        name = f"{self.create_database(dataset)}.{table}"
        exists = self.spark.catalog.tableExists(name)
        if exists and self._is_partitioned(name):
            self.spark.sql(f"DROP TABLE {name}")
            exists = False
        if exists:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(path)}")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quoted(path)}")
            if self._is_partitioned(name):
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def _is_partitioned(self, name: str) -> bool:
        return any(c.isPartition for c in self.spark.catalog.listColumns(name))

    def table(self, dataset: str, table: str) -> DataFrame:
        """The published table by name, from the run committed last."""
        return self.read(dataset, table)

    def comment(self, dataset: str, table: str, comment: str | None,
                column_comments: Mapping[str, str] | None = None) -> None:
        """Attach a table description and column descriptions to a registered table."""
        name = f"{self.database(dataset)}.{table}"
        if comment:
            self.spark.sql(f"COMMENT ON TABLE {name} IS {quoted(comment)}")
        for column, text in (column_comments or {}).items():
            self.spark.sql(f"ALTER TABLE {name} ALTER COLUMN {column} COMMENT {quoted(text)}")
