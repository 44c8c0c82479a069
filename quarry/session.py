"""Session helpers: where jobs keep their written tables and fitted state.

Jobs that materialise intermediate tables, save fitted models or run
streams need a folder every executor can reach.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; only when a session has none
(a local run or a test) do we create a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Spark 4.1 takes a union of tables that are partitioned alike to be partitioned so itself.  Adaptive execution then
# merges small partitions of each table on its own, and grouping or joining the union tears its keys apart.
UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, ANSI, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(UNION_PARTITIONING, "false")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, fitted state and stream progress.

    It is the folder that ``spark.checkpoint.dir`` names, so that a later
    application finds what an earlier one saved.  (Spark's own checkpoints go
    to a new subfolder of it in every application.)  A local session without
    that setting gets a private temporary folder; on a cluster that would
    scatter tables over the machines, so it is an error there.
    """
    lasting = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not lasting and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(lasting or tempfile.mkdtemp(prefix="quarry-"))
        current = spark.sparkContext.getCheckpointDir()
    return (lasting or current).rstrip("/")


def input_files(path: str) -> dict[str, str]:
    """Size and change time of every file under ``path``, by file name.

    Files are listed through Hadoop's file systems, so this holds for any
    store that Spark reads.
    """
    spark = SparkSession.active()
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    if store.exists(root):
        files = store.listFiles(root, True)
        while files.hasNext():
            f = files.next()
            found[f.getPath().toString()] = f"{f.getLen()}:{f.getModificationTime()}"
    return found


def input_signature(*paths: str) -> str:
    """Short fingerprint of path, size and change time of every file under ``paths``.

    Written tables and fitted state are keyed by it, so a changed input never
    reuses results computed from an older one.
    """
    h = hashlib.sha1()
    for p in paths:
        h.update(p.encode())
        h.update("\n".join(sorted(f"{name}:{state}" for name, state in input_files(p).items())).encode())
    return h.hexdigest()[:16]


def state_path(spark: SparkSession, kind: str, name: str, signature: str) -> str:
    return f"{work_dir(spark)}/quarry/{kind}/{name}/{signature}"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path`` when a previous run finished writing it."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return None
    return spark.read.parquet(path)


def materialize(spark: SparkSession, name: str, signature: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` once to the shared folder and read it back.

    This cuts lineage (an executor loss later recomputes from the written
    files, not from the raw input) and lets several jobs share one result.
    The write is a whole-table overwrite, so a rerun after a failure
    replaces any partial output.
    """
    path = state_path(spark, "tables", name, signature)
    done = read_if_written(spark, path)
    if done is not None:
        return done
    build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_json(spark: SparkSession, path: str, state: dict) -> None:
    """Save a small fitted state as one JSON text file in the shared folder."""
    import json

    spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> dict | None:
    """The state saved by :func:`save_json`, or None when there is none."""
    import json

    try:
        row = spark.read.text(path).first()
    except AnalysisException:
        return None
    return json.loads(row[0]) if row else None


def path_signature(*paths: str) -> str:
    """Fingerprint of paths alone, for state that must survive new files arriving (streams)."""
    h = hashlib.sha1()
    for p in paths:
        h.update(p.encode())
    return h.hexdigest()[:16]


def upserted(
    spark: SparkSession,
    name: str,
    path: str,
    read: Callable[[list[str]], DataFrame],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    part: Column,
) -> DataFrame:
    """A kept table that takes in the files that arrived under ``path`` since the last call.

    ``read`` reads the new files alone and ``merge`` applies them to the kept
    rows (None at first).  ``part`` gives every row, kept or new, a whole
    number that merging never changes; only the parts that new rows fall in
    are read and written again.  A record of files and parts is saved last, so
    a run that fails half-way leaves the old state in force.  If a file that
    was taken in has changed or gone, the table is built anew from all files.
    """
    root = state_path(spark, "kept", f"{name}-parts", path_signature(path))
    files = {f: state for f, state in input_files(path).items() if not os.path.basename(f).startswith(("_", "."))}
    kept = load_json(spark, f"{root}/current")
    if kept is None or not kept["files"].items() <= files.items():
        kept = {"files": {}, "parts": {}, "empty": None}
    new = sorted(files.keys() - kept["files"].keys())
    if new or not kept["empty"]:
        rows = read(new or [path])
        touched = {str(r[0]) for r in rows.select(part).distinct().collect()}
        held = [folder for p, folder in kept["parts"].items() if p in touched]
        merged = merge(spark.read.parquet(*held) if held else None, rows)
        version = f"{root}/version-{uuid.uuid4().hex}"
        # Rebalancing gives each part few files and splits large parts over tasks.
        merged.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{version}/rows")
        merged.limit(0).write.parquet(f"{version}/empty")
        parts = kept["parts"] | {p: f"{version}/rows/part={p}" for p in touched}
        kept = {"files": files, "parts": parts, "empty": f"{version}/empty"}
        save_json(spark, f"{root}/current", kept)
    return spark.read.parquet(*(kept["parts"].values() or [kept["empty"]]))


def keep_unions_whole(spark: SparkSession) -> None:
    """Have rows of a union shuffled before they are grouped, in sessions that others built, too."""
    spark.conf.set(UNION_PARTITIONING, "false")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder (created when unset) and read back.

    Cuts lineage: later stages, and recomputation after an executor loss,
    start from the written files.
    """
    work_dir(df.sparkSession)
    keep_unions_whole(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the quarry package importable by Python workers (once per application).

    Pandas functions that run on executors refer to code in this package;
    the package is zipped on the driver and added with ``addPyFile``, the
    same mechanism as ``spark-submit --py-files``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="quarry-pkg-")
    archive = os.path.join(folder, "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.join("quarry", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
