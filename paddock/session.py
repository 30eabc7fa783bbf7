"""Session-level helpers: where a job may write, without changing the caller's session."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.paddock.outputDir"
_LOCAL_DIR: str | None = None
_SHIPPED_TO: str | None = None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write into.

    ``spark.paddock.outputDir`` wins when set; otherwise the cluster's ``spark.checkpoint.dir``.
    Both must name storage every executor can reach (HDFS, object store, shared mount). Only a
    ``local`` master with neither setting falls back to a temporary folder on the one machine.
    """
    conf = spark.sparkContext.getConf()
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: the machine's disk is the only storage the tasks use.
        global _LOCAL_DIR
        if _LOCAL_DIR is None:
            _LOCAL_DIR = tempfile.mkdtemp(prefix="paddock-")
        return _LOCAL_DIR
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or spark.paddock.outputDir) "
        "to storage that all executors can reach"
    )


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable folder for a job's output, so that a rerun overwrites (or re-merges) the previous run.

    With ``source`` (the input folder) each input gets its own folder, so a stored table built from
    one input never mixes with another's.
    """
    base = f"{shared_dir(spark)}/paddock/{name}"
    if source is None:
        return base
    return f"{base}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one run of a job (for sinks that must not overwrite)."""
    return f"{shared_dir(spark)}/paddock/{name}/run-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the session's Python workers, once per session.

    Spark hands the archive to every executor, so jobs that run Python in tasks need no installation there.
    """
    global _SHIPPED_TO
    context = spark.sparkContext
    if _SHIPPED_TO != context.applicationId:
        package = Path(__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="paddock-")) / "paddock.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _SHIPPED_TO = context.applicationId


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder when the session has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/paddock/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` into the reliable checkpoint folder and returns a plan that starts there.

    The rows are cached while the checkpoint is written, so the plan runs once instead of twice
    (a plain RDD checkpoint recomputes its input); the cache is dropped as soon as the files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
