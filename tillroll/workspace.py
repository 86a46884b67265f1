"""Shared folder where jobs write their intermediate and result tables.

Jobs write each stage's output as a Parquet table and read it back.  This
cuts lineage (an executor lost later does not force a recompute of the whole
chain) and lets several reports reuse one stage.  The folder is the one the
cluster names in ``spark.checkpoint.dir``; only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.RLock()
_LOCAL_ROOTS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A
    local-mode session without one gets a fresh temporary folder, which is
    also set as its checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    with _LOCK:
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="tillroll-")
            sc.setCheckpointDir(root)
            _LOCAL_ROOTS[sc.applicationId] = root
    return root


def _fingerprint(parts) -> str:
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


class Workspace:
    """Tables of one application run, under the shared folder.

    ``table(name, key, build)`` writes ``build()`` once per key and returns
    the written table; later calls with the same key read it back.
    """

    _registry: dict[tuple, str] = {}
    _reports: dict[tuple, dict] = {}

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root or shared_folder(spark)
        app = spark.sparkContext.applicationId
        self.root = base.rstrip("/") + f"/tillroll-{app}"
        self._app = app

    def path(self, name: str, key=None) -> str:
        return f"{self.root}/{name}-{_fingerprint([name, key])}"

    def fresh_path(self, name: str) -> str:
        """A path no other call has used, for tables written once."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written to a new table and read back: later jobs see the same rows and start from a short lineage."""
        path = self.fresh_path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, name: str, key, build, partition_by=None) -> DataFrame:
        reg_key = (self._app, name, _fingerprint(key))
        with _LOCK:
            path = self._registry.get(reg_key)
        if path is None:
            path = self.path(name, key)
            writer = build().write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            with _LOCK:
                self._registry[reg_key] = path
        return self.spark.read.parquet(path)

    def saved(self, name: str, key, save) -> str:
        """Path of an artefact written once per key by ``save(path)`` (for example a fitted model)."""
        reg_key = (self._app, name, _fingerprint(key))
        with _LOCK:
            path = self._registry.get(reg_key)
            if path is None:
                path = self.path(name, key)
                save(path)
                self._registry[reg_key] = path
        return path

    def has(self, name: str, key) -> bool:
        with _LOCK:
            return (self._app, name, _fingerprint(key)) in self._registry

    def put_report(self, name: str, key, report: dict) -> None:
        with _LOCK:
            self._reports[(self._app, name, _fingerprint(key))] = dict(report)
        path = self.path(name + "-report", key)
        self.spark.createDataFrame([(json.dumps(report, default=str),)], "report string").coalesce(1).write.mode(
            "overwrite"
        ).text(path)

    def report(self, name: str, key) -> dict | None:
        with _LOCK:
            return self._reports.get((self._app, name, _fingerprint(key)))
