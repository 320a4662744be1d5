"""Session settings and storage locations shared by every job.

Jobs keep durable state (stream checkpoints, sink tables, saved datasets and
models) under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage on a cluster; only a local-mode session without
the setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Layout version of job-owned state; a change of table or checkpoint layout takes a new one,
# so a job never resumes from state written in an older layout.
STATE_VERSION = 7


def use_utc(spark: SparkSession) -> None:
    """Settings that every job relies on.

    All stored times are UTC, so the session zone is too.  JSON objects that repeat
    a key are valid; the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def utc_day(moment: datetime) -> date:
    """The UTC date of a moment; one without a zone is UTC already."""
    return (moment.astimezone(timezone.utc) if moment.tzinfo else moment).date()


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False, schema: str | None = None
) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    With ``spread``, a scan that yields fewer splits than the cluster has cores
    (a small file of one row group) is redistributed round-robin so per-row work
    such as JSON parsing uses every core.  Large inputs already have more
    splits than cores and are left as they are.  A declared ``schema`` spares
    opening file footers to infer one.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if _split_count(spark, path, df) < cores:
            df = df.repartition(cores)
    return df


# Scan split counts already seen in this process, by application and path.  The
# count only steers the spread decision (speed, never results), so a stale
# entry after the files change is harmless.
_SPLITS: dict[tuple[str, str], int] = {}


def _split_count(spark: SparkSession, path: str, df: DataFrame) -> int:
    key = (spark.sparkContext.applicationId, path)
    if key not in _SPLITS:
        _SPLITS[key] = df.rdd.getNumPartitions()
    return _SPLITS[key]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session.  A local-mode session
    without the setting gets a fresh scratch folder; any other session must
    name one, because executors need storage they all see.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at shared storage (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs.

    The same job over the same inputs gets the same folder, so a rerun resumes
    from its checkpoint instead of repeating output.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/eventide/v{STATE_VERSION}/{job}/{digest}"


def run_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a batch job: earlier runs' outputs are never touched."""
    return f"{work_path(spark, job, *inputs)}/run-{uuid.uuid4().hex[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, if there is none, as a sign for other sessions."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(jpath)


def count_files(spark: SparkSession, pattern: str) -> int:
    """The number of files matching a path pattern (one listing call)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(jpath)
    return 0 if matches is None else len(matches)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing directory."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a directory."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
