"""Session settings and shared work folders.

Jobs that must persist intermediate tables (landed feeds, keyed tables,
streaming checkpoints, fitted factors) write below the folder that the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "reelkit",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of the session, from its settings.

    ``SparkContext.setCheckpointDir`` creates a unique sub-folder, so the
    configured root is preferred; the context value is used otherwise.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # setCheckpointDir appends a random child folder; use its parent.
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that persist tables need a "
                "shared folder (set it in the cluster configuration)")
        # Local mode only: every task runs on this machine, so a fresh local
        # folder is shared by all of them. The context remembers it.
        root = tempfile.mkdtemp(prefix="reelkit-")
        spark.sparkContext.setCheckpointDir(root)
    return root or None


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    run = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/reelkit/{job}/{run}"


def lasting_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The place of the tables that ``job`` keeps for one input folder, the same in every run."""
    key = hashlib.sha256(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/reelkit/{job}/input-{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark writes to."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is absent)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_small_file(spark: SparkSession, path: str) -> str:
    """The text of a small file, such as a list of folders."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(hpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under another name and rename it, so that readers see the old text or the new one."""
    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    target = fs.Path(path)
    begun = fs.Path(target.getParent(), f"_{uuid.uuid4().hex[:12]}")
    stream = begun.getFileSystem(conf).create(begun, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    how = spark._sc._gateway.new_array(fs.Options.Rename, 1)
    how[0] = fs.Options.Rename.OVERWRITE
    # Qualified paths: a plain path would be looked up on the default file system of the context.
    qualified = [begun.getFileSystem(conf).makeQualified(p) for p in (begun, target)]
    fs.FileContext.getFileContext(qualified[1].toUri(), conf).rename(*qualified, how)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files below ``paths`` (names, sizes, modification times).

    Used to key results derived from inputs, such as fitted models, so that
    they are reused only while the inputs are unchanged.
    """
    jvm = spark._jvm
    digest = hashlib.sha256()
    for path in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        digest.update("\n".join(sorted(entries)).encode("utf-8"))
    return digest.hexdigest()[:24]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's shared checkpoint folder the target of ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root


BLOCK_ROWS_CONF = "reelkit.blockRows"


def block_rows(spark: SparkSession, default: int = 2048) -> int:
    """Rows per side of one grouped-map product task (setting ``reelkit.blockRows``).

    A task holds about ``block_rows ** 2`` scores of eight bytes; raise it
    where executors have memory to spare (fewer, larger tasks).
    """
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(default)))
