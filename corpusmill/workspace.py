"""Shared folders for intermediate tables, checkpoints and job state.

Jobs that write side tables, model tables or progress markers put them under
the cluster's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster must be shared storage (HDFS, an object store). Each run takes a new
uniquely named subfolder, so nothing is ever cleared or overwritten.

Only when no checkpoint folder is configured *and* Spark runs in local mode
does this module create one in the machine's temporary folder; on a cluster
it raises instead, because a machine-local folder would not survive the loss
of an executor.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works for ``file://``, ``hdfs://`` and ``s3a://`` paths.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the SparkContext."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder (HDFS or object store)"
        )
    local = tempfile.mkdtemp(prefix="corpusmill-")
    spark.conf.set(CHECKPOINT_CONF, local)
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (fails if it already exists).

    The text is written under another name first, so a stop at any moment
    leaves either the whole marker or none.
    """
    fs, hpath = _fs(spark, path)
    _, draft = _fs(spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    # Unlike FileSystem's, this rename never replaces a file.
    hadoop.FileContext.getFileContext(hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(draft), fs.makeQualified(hpath), options
    )


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` on the same file system."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the names, sizes and modification times of the files under ``paths``.

    Used to key a job's persisted state to the exact inputs it was computed
    from, so a rerun over unchanged inputs resumes and a changed input starts
    afresh.
    """
    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, hpath = _fs(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:missing".encode())
            continue
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


def check_unchanged(spark: SparkSession, root: str, paths: list[str]) -> None:
    """Fail if a file under ``paths`` that an earlier run noted in ``root`` has changed or gone; note the files there now."""
    now = {}
    for path in paths:
        fs, hpath = _fs(spark, path)
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            if not str(st.getPath().getName()).startswith(("_", ".")):  # Spark reads no such files
                now[st.getPath().toString()] = f"{st.getLen()}:{st.getModificationTime()}"
    notes = list_names(spark, f"{root}/inputs")
    before = json.loads(read_marker(spark, f"{root}/inputs/{notes[-1]}")) if notes else {}
    changed = sorted(name for name, state in before.items() if now.get(name) != state)
    if changed:
        raise ValueError(f"input files changed after they were read, start with a new state folder: {changed[:3]}")
    if now != before:
        write_marker(spark, f"{root}/inputs/{len(notes):06d}", json.dumps(now))


def keyed_dir(spark: SparkSession, name: str, key: str) -> str:
    """A stable folder under the checkpoint folder for state identified by ``key``."""
    return f"{checkpoint_root(spark)}/{name}-{key}"


def stored_once(spark: SparkSession, name: str, key: str, frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, written by the first call with this ``name`` and ``key`` and read by later ones."""
    root = keyed_dir(spark, name, key)
    marker = f"{root}/commit"
    if not path_exists(spark, marker):
        path = f"{root}/rows-{uuid.uuid4().hex[:8]}"
        frame.write.mode("errorifexists").parquet(path)
        try:
            write_marker(spark, marker, path)
        except Exception:
            # Another run has stored the same rows first.
            if not path_exists(spark, marker):
                raise
    return spark.read.schema(frame.schema).parquet(read_marker(spark, marker))
