"""Session-scoped settings: where jobs may write shared state.

Operators never create a session.  Jobs that cut lineage or need a scratch
table write under the shared folder the cluster names in
``spark.checkpoint.dir``; a user may point job outputs elsewhere with the
``kigyo.output.dir`` setting.  Nothing here falls back to a machine-local
temporary folder, because on a cluster that folder is not shared by executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "kigyo.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store prefix)"
        )
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs that were given no target."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/kigyo-output"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{output_dir(spark)}/{name}/{uuid.uuid4().hex}"


#: Tables this process wrote to cut lineage; only these may be removed again.
_written_tables: set[str] = set()


def write_table(df: DataFrame, *by: str) -> tuple[DataFrame, str]:
    """Store ``df`` as a Parquet table in the shared checkpoint folder; return it read back, and its path.

    With ``by``, the last columns of ``df``, rows are kept in a folder for each value of these.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/kigyo-tables/{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(path)
    _written_tables.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a table that ``write_table`` made in this process and that no pending plan reads."""
    if path in _written_tables:
        _written_tables.remove(path)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The result's plan starts at the written files, so iterative jobs keep
    short plans and a lost executor never forces recomputation of what came
    before.  Unlike an eager ``DataFrame.checkpoint()`` (which computes its
    input once for the action and again to write the checkpoint unless it was
    cached), the input is computed exactly once.
    """
    return write_table(df)[0]


def ship_package(spark: SparkSession, zip_dir: str) -> str:
    """Zip this package into ``zip_dir`` and add it to every executor's Python path.

    Needed when executors do not have the package installed (for example a
    session started outside ``spark-submit --py-files``).  ``zip_dir`` must be
    reachable from the driver; Spark distributes the file to executors.
    """
    import os
    import zipfile

    import kigyo

    pkg_dir = os.path.dirname(os.path.abspath(kigyo.__file__))
    base = os.path.dirname(pkg_dir)
    path = os.path.join(zip_dir, f"kigyo-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(path)
    return path
