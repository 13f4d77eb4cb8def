"""Where jobs keep the tables they write.

Jobs that must persist a result (feature tables, quarantine tables, stream
state) write below one shared folder.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; it must be visible to every
executor, so a machine-local temporary folder is never used there.  Only a
local session without the setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"

#: Private folders of local applications that name none, by application id.
_private: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of the session, creating a local one if allowed.

    The folder is ``spark.checkpoint.dir``; ``DataFrame.checkpoint`` writes
    below it as well.  Only a local session without the setting gets a new
    private folder, the same one for the whole application.
    """
    context = spark.sparkContext
    path = spark.conf.get(_CONF_KEY, None) or _private.get(context.applicationId)
    if not path:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "jobs write their tables and stream progress below it"
            )
        path = _private[context.applicationId] = tempfile.mkdtemp(prefix="shelfcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared folder from then on."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path`` (only the footers are read)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def table_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """The default location of the table ``name`` computed from the given inputs.

    The location lies in a folder of the current Spark application, and the
    input locations are hashed into it: runs over different inputs never
    overwrite each other, a rerun in the same application replaces (or, for
    streams, resumes) its own earlier result, and a new application never
    picks up state left by an older one.  Pass an explicit output location to
    keep a table, or a stream's progress, across applications.
    """
    digest = hashlib.sha1("\x00".join(os.path.abspath(p) if "://" not in p else p
                                      for p in inputs).encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/shelfcast/{app}/{name}/{digest}"
