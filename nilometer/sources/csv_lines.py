"""Positional CSV parsing of export files held as text lines, into typed bronze rows.

The incoming exports arrive as one row per physical line (``file_id``,
``file_name``, ``line_number``, ``line``). Parsing is a projection over those
rows with built-in string and regex functions, so it runs in generated code
on every executor; nothing is collected. A line loads when its field count
and every non-empty field's type match the dataset; otherwise it is rejected
with a reason and kept for quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from nilometer.operators.incremental import write_load
from nilometer.session import evaluate_once
from nilometer.schemas import (AIR_MEASURES, SOLAR_MEASURES, SOLAR_TIME_PARTS,
                               WEATHER_MEASURES)

# A comma and the field after it. Quotes count only where a field starts with one; then it goes on
# to the closing quote, or to the end of the line if that is missing.
QUOTED = '"[^"]*+(?:""[^"]*+)*+'
FIELD = f',({QUOTED}(?:"[^,]*+|$)|[^,]*+)'
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


@dataclass(frozen=True)
class Layout:
    """Field names and kinds of one dataset's CSV, in file order."""
    dataset: str
    fields: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.fields)


LAYOUTS = {
    "weather": Layout("weather", (("city", "text"), ("date", "date"))
                      + tuple((m, "decimal") for m in WEATHER_MEASURES)),
    "air_pollution": Layout("air_pollution", (("city", "text"), ("datetime", "time"))
                            + tuple((m, "decimal") for m in AIR_MEASURES)),
    "solar_energy": Layout("solar_energy", tuple((p, "integer") for p in SOLAR_TIME_PARTS)
                           + tuple((m, "decimal") for m in SOLAR_MEASURES)
                           + (("city", "text"),)),
}


def dataset_files(lines: DataFrame, dataset: str) -> DataFrame:
    """Lines of the files a dataset load reads: name contains the dataset and ends in
    '.csv' (case-sensitive), and only the smallest ``file_id`` of each file name."""
    name = F.col("file_name")
    mine = lines.where(name.contains(dataset) & name.endswith(".csv"))
    firsts = (mine.groupBy("file_name").agg(F.min("file_id").alias("file_id")))
    return mine.join(firsts, ["file_name", "file_id"], "left_semi")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, f"^{QUOTED}", 0)
    text = F.when(field.startswith('"'), F.concat(
        F.replace(F.substring(inner, 2, F.length(inner)), F.lit('""'), F.lit('"')),
        F.substring(field, F.length(inner) + 2, F.length(field)))).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: trailing CR removed, commas outside quotes, quotes undone,
    empty fields NULL."""
    clean = F.regexp_replace(line, "\r$", "")
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(FIELD), F.lit(1)), _unquote)


def _valid(kind: str, v: Column) -> Column:
    if kind == "decimal":
        return v.rlike(DECIMAL_PATTERN)
    if kind == "integer":
        return v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()
    if kind == "date":
        return v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    if kind == "time":
        return (v.rlike(TIME_PATTERN)
                & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
    return F.lit(True)


def _typed(kind: str, v: Column) -> Column:
    if kind == "decimal":
        return v.try_cast("double")
    if kind == "integer":
        return v.try_cast("int")
    if kind == "date":
        return F.try_to_date(v, "yyyy-MM-dd")
    if kind == "time":
        return F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return v


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing CR is removed."""
    return lines.where((F.col("line_number") > 1)
                       & (F.regexp_replace("line", "\r$", "") != ""))


def parse_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """All data lines of the dataset's files with their parse verdict.

    Adds ``fields`` (array of text), ``reason`` (NULL, 'field_count' or
    'bad_value') and one typed column per layout field.
    """
    layout = LAYOUTS[dataset]
    rows = evaluate_once(data_lines(dataset_files(lines, dataset)),
                         fields=split_fields(F.col("line")))
    f = F.col("fields")
    ok_values = F.lit(True)
    for i, (_, kind) in enumerate(layout.fields):
        v = F.get(f, i)
        ok_values = ok_values & (v.isNull() | _valid(kind, v))
    reason = (F.when(F.size(f) != layout.width, F.lit("field_count"))
              .when(~ok_values, F.lit("bad_value")))
    return rows.withColumn("reason", reason).select(
        "*", *[_typed(kind, F.get(f, i)).alias(name)
               for i, (name, kind) in enumerate(layout.fields)])


def load_bronze(lines: DataFrame, dataset: str, as_of,
                loaded_names: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed bronze rows and rejected lines of one dataset's not-yet-loaded files.

    ``loaded_names`` (a ``file_name`` column) lists files loaded by earlier runs;
    they are skipped so a rerun loads nothing. ``as_of`` becomes ``load_timestamp``.
    """
    if loaded_names is not None:
        lines = lines.join(loaded_names.select("file_name").distinct(), "file_name",
                           "left_anti")
    parsed = parse_lines(lines, dataset)
    names = [n for n, _ in LAYOUTS[dataset].fields]
    stamp = F.lit(str(as_of)).cast("timestamp_ntz").alias("load_timestamp")
    good = parsed.where(F.col("reason").isNull()).select(
        "file_id", "line_number", *names, stamp)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "line_number", F.lit(dataset).alias("dataset"), "reason",
        "line")
    return good, rejected


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected data line of the three dataset loads, with dataset and reason."""
    out = None
    for dataset in LAYOUTS:
        part = parse_lines(lines, dataset).where(F.col("reason").isNotNull()).select(
            "file_id", "file_name", "line_number", F.lit(dataset).alias("dataset"),
            "reason", "line")
        out = part if out is None else out.unionByName(part)
    return out


def loaded_file_names(lines: DataFrame, dataset: str) -> DataFrame:
    """File names a load of ``lines`` reads, recorded so the next run skips them."""
    return dataset_files(lines, dataset).select("file_name").distinct()


def read_csv_files(spark, path: str, dataset: str, schema, as_of) -> tuple[DataFrame, DataFrame]:
    """Read export files directly with the CSV source, selected by name pattern.

    Columns bind by position to ``schema`` (the bronze schema without the load
    stamp); a header line is skipped, ``"`` quotes, empty fields are NULL.
    Lines that do not parse land in ``_corrupt_record`` and are returned as
    the rejected set; the corrupt-record column is materialized with the rows
    before the split, as Spark requires.
    """
    from pyspark.sql import types as T
    with_corrupt = T.StructType(list(schema.fields)
                                + [T.StructField("_corrupt_record", T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("header", "true").option("quote", '"').option("escape", '"')
           .option("nullValue", "").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .option("pathGlobFilter", f"*{dataset}*.csv")
           .csv(path)
           .withColumn("file_path", F.col("_metadata.file_path"))
           .persist())
    stamp = F.lit(str(as_of)).cast("timestamp_ntz").alias("load_timestamp")
    good = raw.where(F.col("_corrupt_record").isNull()).select(
        *[f.name for f in schema.fields], stamp, "file_path")
    rejected = raw.where(F.col("_corrupt_record").isNotNull()).select(
        "file_path", F.col("_corrupt_record").alias("line"))
    return good, rejected


def load_summary(lines: DataFrame) -> DataFrame:
    """Per dataset and loaded file: data lines, loaded lines and rejected lines by reason."""
    out = None
    for dataset in LAYOUTS:
        parsed = parse_lines(lines, dataset)
        part = parsed.groupBy("file_id", "file_name").agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col("reason").isNull()).alias("loaded"),
            F.count_if(F.col("reason") == "field_count").alias("field_count_rejects"),
            F.count_if(F.col("reason") == "bad_value").alias("bad_value_rejects"))
        part = part.select(F.lit(dataset).alias("dataset"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def load_files_once(spark, path: str, dataset: str, schema, bronze_path: str,
                    quarantine_path: str, checkpoint: str, as_of):
    """Load every CSV export file under ``path`` that names ``dataset`` exactly once.

    The file stream source records the files it has read in its checkpoint, so a
    rerun (``availableNow``) reads only files that arrived since. Parsed rows are
    added to the bronze table by batch (``load_no``), lines that do not parse to the
    quarantine.
    Returns the finished ``StreamingQuery``.
    """
    from pyspark.sql import types as T
    with_corrupt = T.StructType(list(schema.fields)
                                + [T.StructField("_corrupt_record", T.StringType())])
    stream = (spark.readStream.schema(with_corrupt)
              .option("header", "true").option("quote", '"').option("escape", '"')
              .option("nullValue", "").option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt_record")
              .option("pathGlobFilter", f"*{dataset}*.csv")
              .csv(path))
    stamp = F.lit(str(as_of)).cast("timestamp_ntz").alias("load_timestamp")
    names = [f.name for f in schema.fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            # A batch that is repeated after a crash replaces what it wrote before.
            write_load(rows.where(F.col("_corrupt_record").isNull()).select(*names, stamp),
                       bronze_path, batch_id)
            write_load(rows.where(F.col("_corrupt_record").isNotNull())
                       .select(F.col("_corrupt_record").alias("line")), quarantine_path, batch_id)
        finally:
            rows.unpersist()

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
