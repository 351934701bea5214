"""Shared folders for the files a job writes: stores, models, stream checkpoints.

On a cluster these must live on storage every executor and the driver can
reach. The library reads the folder from the session's ``spark.checkpoint.dir``
setting. Only a local session without that setting gets a fresh folder of its
own, which is also registered as the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY, None)
    sc = spark.sparkContext
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage"
            )
        root = tempfile.mkdtemp(prefix="txnrisk-")
        spark.conf.set(_CONF_KEY, root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), *[p.strip("/") for p in parts]])


def file_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total bytes and latest change of a file or of the files in a folder."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return sum(f.getLen() for f in files), max((f.getModificationTime() for f in files), default=0)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or null if there is none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(conf)
    if not files.exists(target):
        return None
    source = files.open(target)
    try:
        return source.readUTF()
    finally:
        source.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers find the old text or the new one."""
    gateway, conf = spark.sparkContext._gateway, spark.sparkContext._jsc.hadoopConfiguration()
    fs = gateway.jvm.org.apache.hadoop.fs
    target, draft = fs.Path(path), fs.Path(f"{path}.{run_stamp()}")
    out = draft.getFileSystem(conf).create(draft)
    out.writeUTF(text)
    out.close()
    options = gateway.new_array(getattr(fs, "Options$Rename"), 1)
    options[0] = getattr(fs, "Options$Rename").OVERWRITE
    qualified = target.getFileSystem(conf).makeQualified(target)
    fs.FileContext.getFileContext(qualified.toUri(), conf).rename(draft, target, options)


def fingerprint(*values: object) -> str:
    """A short stable name for a set of inputs, e.g. a source path and settings."""
    return hashlib.sha1("|".join(map(str, values)).encode("utf-8")).hexdigest()[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder as Spark's checkpoint folder if none is set yet."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def run_stamp() -> str:
    """A new folder name for one run's output (UTC time to the microsecond)."""
    from datetime import datetime, timezone

    return "run-" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
