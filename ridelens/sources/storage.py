"""Where jobs keep their intermediate tables, stream checkpoints and outputs.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir` (the same folder `DataFrame.checkpoint()` uses), never a
machine-local temporary folder: on a cluster every executor must see it, and
a restarted job must find its own earlier state there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Folders that this process named for its own runs.
_run_folders: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session.

    Read from `spark.checkpoint.dir`; a session that only called
    `SparkContext.setCheckpointDir` gets that folder instead. A session on a
    local master (one machine, as in tests) with neither gets a new folder of
    its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ridelens-work-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "No shared working folder: set spark.checkpoint.dir to a folder that all "
            "executors can read and write."
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's state, so that a rerun finds it again."""
    return "/".join([work_root(spark), *parts])


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for one run's outputs."""
    folder = job_folder(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    _run_folders.add(folder)
    return folder


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that `new_run_folder` named in this run."""
    if folder not in _run_folders:
        raise ValueError(f"{folder} was not made in this run")
    fs, hpath = _located(spark, folder)
    fs.delete(hpath, True)
    _run_folders.remove(folder)


def _located(spark: SparkSession, path: str):
    """The file system that holds `path` (local, HDFS, object store), and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def file_version(spark: SparkSession, path: str) -> str | None:
    """Length and modification time of a file, which tell a replaced file from the old one; None for a folder."""
    fs, hpath = _located(spark, path)
    status = fs.getFileStatus(hpath)
    return None if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob `pattern` that hold a completed write."""
    fs, hpath = _located(spark, f"{pattern}/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(hpath) or [])


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to `target`, which must not exist."""
    fs, hpath = _located(spark, source)
    if not fs.rename(hpath, _located(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")
