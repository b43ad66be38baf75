"""Where jobs keep their durable output.

Jobs that must write (reports, stored tables, models, stream checkpoints) put
their files under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder must be visible to every executor, so a lost executor never takes
written results with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


_missing_dir_handler = None


def when_checkpoint_dir_missing(handler) -> None:
    """Let an application choose a checkpoint folder when the session names none.

    ``handler(spark)`` is called once, the first time a job needs the folder
    and finds none set; it should call ``spark.sparkContext.setCheckpointDir``.
    """
    global _missing_dir_handler
    _missing_dir_handler = handler


def _configured_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = _configured_root(spark)
    if not root and _missing_dir_handler is not None:
        _missing_dir_handler(spark)
        root = _configured_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's output under the shared folder."""
    return "/".join([checkpoint_root(spark), "skillcast", *parts])


def dataset_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A path for a job's output that belongs to one input folder.

    Tables that jobs append to or merge into are kept apart per input folder,
    so ingesting one set of landed files never mixes with another's.
    """
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, *parts, key)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
