"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 256 << 20) -> int:
    """Initial shuffle partitions for an input size: about ``target_bytes`` each, at least two per core.

    AQE coalesces partitions that turn out small, so starting high is cheap,
    while too few partitions at 100 TB would spill or fail.
    """
    return max(2 * cores, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    UTC time; AQE with partition coalescing and skew-join splitting; Arrow
    for pandas UDFs; RocksDB state for streams, so deduplication and session
    state live off the JVM heap and checkpoint incrementally; session windows
    pre-merged per partition before their shuffle; no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Merge session windows inside each partition before the shuffle, so a hot key's
        # records reach the session operator as a few partial sessions, not as every row.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for models, side outputs and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  When that is unset the
    session must be local (a test or a laptop run); a fresh temporary folder
    is then taken and registered as the checkpoint folder.  On a cluster an
    unset setting is an error, since a machine-local folder would not be seen
    by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quarry jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOT:
        _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[app])
    return _LOCAL_ROOT[app]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work root for one run of one job."""
    return f"{work_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``quarry`` importable in Python workers, for jobs that run pandas UDFs.

    The package is zipped once per application and added with ``addPyFile``,
    which distributes it to every executor (the same as ``--py-files``).
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="quarry-package-"), "quarry.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.join("quarry", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(app)
