"""Session helpers: time zone, shared work folder and table access."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def build_session(app_name: str = "nilometer", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    UTC session zone, ANSI mode, adaptive execution with skew-join handling.
    The web UI stays off; jobs are meant to run non-interactively.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; every time rule in the library is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work tables that cut lineage or hold intermediate state are written
    below it, never to a machine-local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for work tables")
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/nilometer/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a Parquet table exists at ``root/name.parquet`` (or in the catalog)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) or spark.catalog.tableExists(name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared folder.

    Used before plans that read their input several times (range sampling,
    counts and the rows themselves) so the upstream work runs once, and so a
    lost executor re-reads the checkpoint instead of recomputing the lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/rdd")
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table below the shared folder and read it back.

    The planner then knows the table's true size, so it broadcasts a small one however
    large the tables were that it was made from.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def evaluate_once(df: DataFrame, **columns) -> DataFrame:
    """Add expensive columns (a JSON parse, a regex split) evaluated once per row.

    A filter on columns derived from a plain projection is pushed below it and
    the optimizer inlines the aliased expression into every reference of the
    predicate, re-running the parse for each. Producing the columns through a
    generator (``inline`` of a one-element array) keeps predicates above it.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
