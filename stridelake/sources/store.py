"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Jobs that write silver tables, quarantine tables or stream checkpoints put
them under one shared folder that every executor can reach. The folder is read
from the session; only a local session without one (a test or a laptop run)
gets a fresh temporary folder of its own.

Every run writes into a new folder of its own (``<shared>/<label>-<stamp>-<id>``)
and never deletes anything, so readers of an earlier run are never disturbed.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
# Folders made for local sessions without a shared folder, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None) or spark.conf.get(_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF} is not set; jobs that write need a shared folder on the cluster")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="stridelake-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For jobs that feed one large intermediate (the clean samples) into many
    outputs: the checkpoint is reliable storage, so a lost executor does not
    force recomputation from the landed files, and it keeps the plan's
    partitioning, so later aggregations by the same key need no new shuffle.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
