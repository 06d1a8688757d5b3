"""Landing of export files: what to upload, what the landing store holds, which load
reads which file, and the distributed copy itself.

The listings are tables of file metadata (``store``, ``path``, ``file_name``,
``size_bytes``), so each decision is a DataFrame plan and scales with the
number of files.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from nilometer.reference_data import DATASETS

# Order in which the inventory assigns a file to the first dataset it names.
INVENTORY_ORDER = ("air_pollution", "solar_energy", "weather")


def incoming_csv(listing: DataFrame) -> DataFrame:
    """Incoming files whose base name ends in '.csv' exactly (lower case)."""
    return listing.where((F.col("store") == "incoming") & F.col("file_name").endswith(".csv"))


def new_files(listing: DataFrame, target_prefix: str = "bronze/") -> DataFrame:
    """Incoming CSV files whose base name is not in the landing store yet.

    A name found in several incoming folders is listed once, with its smallest
    path (code-point order) and that row's size; rows sharing that path are
    decided by the smaller ``file_id``.
    """
    landed = listing.where(F.col("store") == "landed").select("file_name").distinct()
    pending = incoming_csv(listing).join(landed, "file_name", "left_anti")
    first = (pending.groupBy("file_name")
             .agg(F.min_by(F.struct("path", "size_bytes"), F.struct("path", "file_id"))
                  .alias("f")))
    return first.select("file_name", F.col("f.path").alias("path"),
                        F.col("f.size_bytes").alias("size_bytes"),
                        F.concat(F.lit(target_prefix), F.col("file_name")).alias("target_name"))


def upload_summary(listing: DataFrame) -> DataFrame:
    """Counts of incoming CSV names found, to upload, and skipped as already landed."""
    landed = (listing.where(F.col("store") == "landed").select("file_name").distinct()
              .withColumn("__landed", F.lit(True)))
    found = incoming_csv(listing).select("file_name").distinct().join(landed, "file_name",
                                                                      "left")
    return found.agg(F.count(F.lit(1)).alias("found"),
                     F.count_if(F.col("__landed").isNull()).alias("uploaded"),
                     F.count_if(F.col("__landed").isNotNull()).alias("skipped"))


def copy_files(plan: DataFrame, landing_root: str) -> DataFrame:
    """Copy each planned file into ``landing_root/target_name`` without overwriting.

    The copy runs inside the executors (one Arrow batch of file paths per task)
    through the Arrow file-system layer, so it scales with the number of files
    and never routes bytes through the driver. Returns one status row per file.
    """
    root = landing_root.rstrip("/")

    def copy_batches(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyarrow import fs as pafs

        for pdf in batches:
            status = []
            for src, target in zip(pdf["path"], pdf["target_name"]):
                dest = f"{root}/{target}"
                try:
                    src_fs, src_path = pafs.FileSystem.from_uri(src) if "://" in src \
                        else (pafs.LocalFileSystem(), src)
                    dst_fs, dst_path = pafs.FileSystem.from_uri(dest) if "://" in dest \
                        else (pafs.LocalFileSystem(), dest)
                    if dst_fs.get_file_info(dst_path).type != pafs.FileType.NotFound:
                        status.append("exists")
                        continue
                    dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                    pafs.copy_files(src_path, dst_path, source_filesystem=src_fs,
                                    destination_filesystem=dst_fs)
                    status.append("copied")
                except OSError as err:
                    status.append(f"failed: {err}")
            yield pd.DataFrame({"file_name": pdf["file_name"], "status": status})

    return (plan.select("file_name", "path", "target_name")
            .mapInPandas(copy_batches, "file_name string, status string"))


def file_inventory(listing: DataFrame) -> DataFrame:
    """Landed CSV files per dataset (first of air_pollution, solar_energy, weather that the
    lower-cased path names) and in total; the job fails when there are none."""
    landed = listing.where((F.col("store") == "landed") & F.col("path").endswith(".csv"))
    path = F.lower(F.col("path"))
    dataset = None
    for d in INVENTORY_ORDER:
        dataset = (F.when(path.contains(d), d) if dataset is None
                   else dataset.when(path.contains(d), d))
    counts = landed.select(dataset.alias("dataset")).agg(
        *[F.count_if(F.col("dataset") == d).alias(d) for d in INVENTORY_ORDER],
        F.count(F.lit(1)).alias("total"))
    checked = counts.withColumn(
        "total", F.when(F.col("total") == 0,
                        F.raise_error(F.lit("no CSV file in the landing store")).cast("bigint"))
        .otherwise(F.col("total")))
    names = list(INVENTORY_ORDER) + ["total"]
    return checked.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("dataset"), F.col(n).cast("bigint").alias("file_count"))
        for n in names])).alias("s")).select("s.dataset", "s.file_count")


def file_routing(listing: DataFrame) -> DataFrame:
    """Which dataset loads read each landed file: whole path contains the dataset name
    and ends in '.csv', both case-sensitive; a file may feed two loads."""
    landed = listing.where(F.col("store") == "landed")
    path = F.col("path")
    selecting = F.filter(F.array(*[F.lit(d) for d in DATASETS]),
                         lambda d: F.instr(path, d) > 0)
    return (landed.where(path.endswith(".csv"))
            .select("file_id", "file_name", F.explode(selecting).alias("dataset")))
