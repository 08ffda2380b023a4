"""Session-level helpers: where lineage cuts, job outputs and stream state live.

On a cluster the shared folder comes from ``spark.checkpoint.dir``, which the
cluster configuration names. Only a local session without that setting gets a
fresh folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.tabulon.output.dir"
# Where a local session without CHECKPOINT_CONF keeps its own folder.
PRIVATE_CONF = "spark.tabulon.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a new private folder is created and registered; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(PRIVATE_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tabulon-checkpoints-")
        spark.conf.set(PRIVATE_CONF, root)
    # DataFrame.checkpoint writes to the context's folder; point it at the
    # shared one (a session without a local context manages this itself).
    context = spark.sparkContext if _has_context(spark) else None
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def _has_context(spark: SparkSession) -> bool:
    try:
        spark.sparkContext
    except Exception:
        return False
    return True


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write (ingested tables, stream sinks).

    ``spark.tabulon.output.dir`` wins when set; otherwise a ``tabulon``
    folder beside the checkpoints is used.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_root(spark), "tabulon")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output under :func:`output_root`."""
    return os.path.join(output_root(spark), *parts)


def input_digest(data_dir: str) -> str:
    """Short name for an input folder, so that outputs of different inputs stay apart.

    A path with a scheme (``s3://...``) counts as it is; a local one counts
    as absolute. A trailing slash makes no difference.
    """
    path = data_dir if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
