"""Where jobs write their outputs and lineage cuts.

Jobs write into the shared folder the cluster names in `spark.checkpoint.dir`
(read from the session), never into a machine-local temporary folder, so that
written tables survive the loss of any executor. A job may also be given an
explicit output folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by `spark.checkpoint.dir`. A session
    with a local master and no such setting gets a fresh temporary folder on
    this machine, which is then also set as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder or give the job an output folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelscope-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/funnelscope/{name}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, name: str, scratch: Scratch | None = None) -> DataFrame:
    """Write `df` as Parquet under the shared root and continue from the written table.

    Use it where several outputs consume one intermediate: each consumer
    then scans the written table (with column pruning and filter pushdown)
    instead of recomputing it, and a lost executor costs a re-read rather
    than a recomputation from the source. With a `scratch` scope the folder
    is removed when the scope ends.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    if scratch := scratch or (_open[-1] if _open else None):
        scratch.made.append(path)
    return spark.read.parquet(path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to `path`. Any other trouble with the folder raises an error."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


_open: list[Scratch] = []  # scopes that take in every table written


class Scratch:
    """A scope for intermediate tables: folders written inside it are removed at its end.

    Only folders this process created in the scope are removed. Use it around a
    job whose result has been written elsewhere before the scope ends. With
    `everything`, it takes in all tables that are written in the scope without
    naming another one.
    """

    def __init__(self, spark: SparkSession, everything: bool = False):
        self.spark = spark
        self.everything = everything
        self.made: list[str] = []

    def __enter__(self) -> Scratch:
        if self.everything:
            _open.append(self)
        return self

    def __exit__(self, *exc) -> None:
        if self.everything:
            _open.remove(self)
        self.remove()

    def remove(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.made.clear()
