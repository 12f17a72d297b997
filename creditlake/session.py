"""Spark session defaults and the shared storage root.

Jobs that store tables (warehouse, features, registry, streaming state) keep
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
The session is the single source of that setting, so a job never falls back
to a machine-local folder on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "creditlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The time zone is pinned to UTC because every timestamp in the book is a
    zone-less UTC wall-clock value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python over Arrow batches pickle functions of this
    package; executors import it from a zip distributed with ``addPyFile``,
    once per Spark application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    handle, archive = tempfile.mkstemp(prefix="creditlake-", suffix=".zip")
    with os.fdopen(handle, "wb") as raw, zipfile.ZipFile(raw, "w") as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, str(path.relative_to(package.parent)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables and checkpoints must live where every executor (and a
    restarted driver) can reach them, so on a cluster an unset folder is an
    error.  A ``local`` session runs in one process on one machine; there a
    fresh folder of its own is the shared folder, and it is set on the
    session for the rest of the run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="creditlake-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store path) before running stored jobs")
    return root.rstrip("/")


def _code_digest() -> str:
    """Digest of this library's source, so stored tables never outlive their code."""
    digest = hashlib.sha1()
    package = Path(__file__).resolve().parent
    for path in sorted(package.rglob("*.py")):
        digest.update(str(path.relative_to(package)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


CODE_DIGEST = _code_digest()


def input_digest(spark: SparkSession, tables_dir: str) -> str:
    """Digest of the paths, sizes and modification times of all files below a folder.

    Spark lists the files; their content is not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables_dir)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    count, total = files.agg(F.count("file"), F.sum("file")).first()
    return hashlib.sha1(f"{tables_dir.rstrip('/')} {count} {total}".encode()).hexdigest()[:12]


def dataset_root(spark: SparkSession, tables_dir: str, area: str) -> str:
    """Folder for tables derived from one input folder, per job area.

    Derived tables belong to one state of the input: when a file is added,
    changed or removed the folder's name changes, so nothing stale is read.
    Versions of the library do not share tables either (a digest of its source).
    """
    digest = input_digest(spark, tables_dir)
    return f"{storage_root(spark)}/creditlake/{CODE_DIGEST}/{digest}/{area}"
