"""Session conventions shared by every job: UTC time and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK = {}


def use_utc(spark: SparkSession) -> SparkSession:
    """All times in this library are UTC; pin the session zone so dates and hours are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, used for every write of a job.

    On a cluster ``spark.checkpoint.dir`` must be set to shared storage. Only a
    local-mode session without it gets a private temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK:
        folder = tempfile.mkdtemp(prefix="stationlake-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_WORK[key] = folder
    return _LOCAL_WORK[key]


def new_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/stationlake/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """One input table of the data folder, read as Parquet (columns pruned and filters pushed)."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df):
    """Round-robin ``df`` over the cluster's cores when its input comes in fewer splits.

    Decoding landed cells is CPU-bound; a table stored as a few large row groups
    would otherwise be decoded by a few tasks. Inputs with at least as many
    splits as cores (the normal case for large data) are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs and ``mapInPandas``).

    Zips the package once per Spark context and adds it with ``addPyFile``; Spark
    then distributes it to every executor. The zip goes to the shared folder when
    that is a file path, else to a driver-local file that Spark itself serves.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = new_path(spark, "pyfiles")
    local = base[len("file:"):] if base.startswith("file:") else (base if "://" not in base else None)
    folder = local or tempfile.mkdtemp(prefix="stationlake-pyfiles-")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "stationlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def materialize(df):
    """Write ``df`` once as Parquet to the shared folder and continue from that copy.

    For inputs a job reads several times (self-joins, graph rounds, model fitting):
    later reads come from the written rows instead of repeating the work, with columns
    pruned and statistics known. The lineage is cut, so a lost executor recomputes
    from the copy.
    """
    path = new_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
