"""Stage outputs: partitioned writes, immutable versions with a latest pointer,
and year-by-year restartable datasets.

Everything goes through Spark's readers and writers, so the same code works on
a local folder or an object store.  Publishing is append-only: a version is
written to its own folder, read back, given a completion marker and only then
recorded in the pointer log, so readers never see a partly written version.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER_SCHEMA = "version string, path string, published_ns long, rows long, config string"
MARKER_SCHEMA = "year int, version string, inputs string, rows long, written_ns long"


# Partition folders that a task writes to at a time; rows of further ones are sorted first.
MAX_OPEN_FILES = 100
# Bytes of stored files that a task reads when it may read only a few of them.
FEW_FILES_BYTES = 96 * 1024 * 1024


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Session settings for the time of a block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def unsorted_writes(spark: SparkSession):
    """Let tasks write to several partition folders side by side instead of sorting their rows by folder."""
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES})


def few_files_per_task(spark: SparkSession, most: int):
    """Let a task read at most ``most`` files, however small they are."""
    return settings(spark, {"spark.sql.files.maxPartitionBytes": FEW_FILES_BYTES,
                            "spark.sql.files.openCostInBytes": FEW_FILES_BYTES // most})


def _missing(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def config_hash(config: dict) -> str:
    """Stable short hash of the parameters that define a dataset."""
    blob = json.dumps(config, sort_keys=True, default=str).encode()
    return hashlib.sha256(blob).hexdigest()[:16]


def new_version_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, base: str, config: dict | None = None, verify: bool = True) -> str:
    """Write ``df`` as a new immutable version under ``base`` and record it as latest.

    Returns the version folder.  Raises if the version cannot be read back.
    """
    spark = df.sparkSession
    base = base.rstrip("/")
    version = new_version_id()
    path = f"{base}/versions/{version}"
    df.write.mode("errorifexists").parquet(path)
    rows = -1
    if verify:
        back = spark.read.parquet(path)
        rows = back.count()
        if back.columns != df.columns:
            raise RuntimeError(f"version {version} read back with columns {back.columns}, expected {df.columns}")
    cfg = json.dumps(config or {}, sort_keys=True, default=str)
    record = [(version, path, time.time_ns(), rows, cfg)]
    spark.createDataFrame(record, POINTER_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{base}/markers/{version}"
    )
    spark.createDataFrame(record, POINTER_SCHEMA).coalesce(1).write.mode("append").json(f"{base}/pointers")
    return path


def latest_version(spark: SparkSession, base: str, where: Column | None = None) -> str | None:
    """Folder of the most recently published version under ``base``, or None.

    ``where`` picks among the recorded versions, for example by their ``config``.
    """
    try:
        ptr = spark.read.schema(POINTER_SCHEMA).json(f"{base.rstrip('/')}/pointers")
    except AnalysisException as exc:
        if _missing(exc):
            return None
        raise
    ptr = ptr if where is None else ptr.filter(where)
    row = ptr.orderBy(F.col("published_ns").desc(), F.col("version").desc()).select("path").first()
    return row["path"] if row else None


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest published version under ``base``; never several versions at once."""
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published version under {base}")
    return spark.read.parquet(path)


def files_id(df: DataFrame, *by: str) -> DataFrame:
    """An id of the files behind a scan, per value of the ``by`` columns.

    Path, size and modification time identify a file, so a file that is
    overwritten under its old name counts as new.  Only the ``by`` columns are read.
    """
    meta = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    files = df.select(*by, *meta).distinct()
    return files.groupBy(*by).agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time")).alias("id"))


@dataclass
class YearlyDataset:
    """A dataset stored year by year, each write of a year in a folder of its own.

    A log of markers names the folder that holds each year, and what the year
    was made from.  A year is replaced as a whole by a newer marker, so nothing
    of the old one stays, and a write that fails leaves the old one in place.
    """

    spark: SparkSession
    base: str
    partition_by: tuple[str, ...] = ("year", "month")

    @property
    def data(self) -> str:
        return f"{self.base}/data"

    @property
    def markers(self) -> str:
        return f"{self.base}/markers"

    def _folder(self, marker) -> str:
        return f"{self.data}/version={marker['version']}/year={marker['year']}"

    def _readable(self, marker) -> bool:
        if not marker["rows"]:
            return True
        try:
            self.spark.read.parquet(self._folder(marker))
        except AnalysisException as exc:
            if _missing(exc):
                return False
            raise
        return True

    def current(self) -> dict:
        """The newest marker of every year whose rows can be read."""
        try:
            log = self.spark.read.schema(MARKER_SCHEMA).json(self.markers)
        except AnalysisException as exc:
            if _missing(exc):
                return {}
            raise
        newest = log.groupBy("year").agg(F.max_by(F.struct(*log.columns), "written_ns").alias("m"))
        return {r["m"]["year"]: r["m"] for r in newest.collect() if self._readable(r["m"])}

    def completed_years(self, inputs: dict[int, str] | None = None) -> set[int]:
        """Years that are stored; with ``inputs``, only those made from the given input ids."""
        return {y for y, m in self.current().items() if inputs is None or m["inputs"] == inputs.get(y, "")}

    def gathered(self, df: DataFrame) -> DataFrame:
        """The rows with those of one partition folder close together.

        Adaptive execution puts small folders into one task and splits large
        ones to the advisory size, so a write makes few files of a useful size.
        """
        return df.hint("rebalance", *self.partition_by)

    def write_years(self, df: DataFrame, years, inputs: dict[int, str] | None = None, is_gathered: bool = False,
                    folders_per_file: int | None = None) -> None:
        """Store the rows of ``years`` as their new version, then mark each year done.

        Rows are :meth:`gathered` here unless ``is_gathered``.  A caller whose
        rows grow on the way gathers them while they are still small.  Rows read
        from files that each hold rows of up to ``folders_per_file`` partition
        folders are written without a sort: a task gets only so many files.
        """
        years = sorted(set(years))
        version = new_version_id()
        rows = df.filter(F.col("year").isin(years))
        rows = rows if is_gathered else self.gathered(rows)
        path = f"{self.data}/version={version}"
        few_files = few_files_per_task(self.spark, MAX_OPEN_FILES // folders_per_file) if folders_per_file else nullcontext()
        with unsorted_writes(self.spark), few_files:
            rows.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(path)
        try:
            counts = self.spark.read.parquet(path).groupBy("year").count().collect()
        except AnalysisException as exc:
            if not _missing(exc):
                raise
            counts = []
        written, now = {r["year"]: r["count"] for r in counts}, time.time_ns()
        record = [(y, version, (inputs or {}).get(y, ""), int(written.get(y, 0)), now) for y in years]
        self.spark.createDataFrame(record, MARKER_SCHEMA).coalesce(1).write.mode("append").json(self.markers)

    def read(self, years) -> DataFrame | None:
        """Stored rows of ``years``; None when they have none.  Raises when a year is not stored."""
        years, held = sorted(set(years)), self.current()
        if missing := [y for y in years if y not in held]:
            raise RuntimeError(f"years not extracted: {missing}")
        folders = [self._folder(held[y]) for y in years if held[y]["rows"]]
        if not folders:
            return None
        return self.spark.read.option("basePath", self.data).parquet(*folders).drop("version")
