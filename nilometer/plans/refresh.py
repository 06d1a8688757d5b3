"""The batch refresh: new files, bronze loads, silver upserts, dimensions, fact upserts
and data tests, incrementally or as a full rebuild, on stored Parquet tables.

Layout below the warehouse folder::

    landed_files/          names of files uploaded to the landing store
    bronze/<dataset>/      bronze rows (seeded from existing bronze tables), by load
    loaded_files/<dataset> file names already loaded (a rerun skips them)
    quarantine/<dataset>   rejected CSV lines with file, line number and reason
    silver/<table>/        upserted by key, partitioned by year, with _high_water
    gold/dim_date, gold/dim_governorate
    gold/<fact>/           upserted by surrogate key, partitioned by year
    rejected/<fact>        silver rows with no governorate key
    tests/report, tests/failures/<test>
    reports/               per run and table the marks and the rows read and written

Each silver table reads only bronze rows loaded after its stored high-water
mark; each fact reads only silver rows loaded after its own. Marks are
written after the data, so a failed run leaves them unmoved and the next run
redoes the same delta (upserts make that harmless).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.operators import incremental as inc, quality, warehouse as wh
from nilometer.session import new_work_dir, read_table, store, use_utc
from nilometer.sources import csv_lines, landing

SILVER = {
    "weather": ("silver_weather", wh.silver_weather, ["governorate", "date"], "date"),
    "air_pollution": ("silver_air_pollution", wh.silver_air_pollution,
                      ["governorate", "datetime"], "datetime"),
    "solar_energy": ("silver_solar_energy", wh.silver_solar_energy,
                     ["governorate", "datetime"], "datetime"),
}
FACTS = {
    "weather": ("fact_weather", wh.fact_weather, "weather_key", "date"),
    "air_pollution": ("fact_air_pollution", wh.fact_air_pollution, "air_pollution_key",
                      "datetime"),
    "solar_energy": ("fact_solar_energy", wh.fact_solar_energy, "solar_energy_key",
                     "datetime"),
}


def _drop_part(df: DataFrame | None) -> DataFrame | None:
    return None if df is None else df.drop(inc.PART, inc.LOAD)


class Warehouse:
    """Stored warehouse tables below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.steps: list[tuple] = []

    def p(self, *parts: str) -> str:
        return "/".join([self.path, *parts])

    def read(self, *parts: str) -> DataFrame | None:
        return _drop_part(inc.read_stored(self.spark, self.p(*parts)))

    # -- steps ------------------------------------------------------------------

    def seed_bronze(self, bronze: dict[str, DataFrame]) -> None:
        """Copy already-loaded bronze tables in, once (the first run of a warehouse)."""
        for name, df in bronze.items():
            # The marker file says that a write was completed.
            if not inc.path_exists(self.spark, self.p("bronze", name, f"{inc.LOAD}=0", "_SUCCESS")):
                inc.write_load(df, self.p("bronze", name), 0)

    def land(self, listing: DataFrame, landing_root: str | None = None) -> DataFrame:
        """List incoming CSV files not yet landed; with ``landing_root``, copy them there
        (executor-side, never overwriting) and record those that are there afterwards."""
        landed = self.read("landed_files")
        full = listing if landed is None else listing.unionByName(
            landed.select(*listing.columns))
        plan = landing.new_files(full)
        if landing_root:
            copies = store(landing.copy_files(plan, landing_root), "uploads")
            inc.append_table(copies, self.p("upload_log"))
            done = plan.join(copies.where(F.col("status").isin("copied", "exists")), "file_name",
                             "left_semi").select("file_name", "path")
            inc.append_table(listing.join(done, ["file_name", "path"], "left_semi")
                             .withColumn("store", F.lit("landed")), self.p("landed_files"))
        return plan

    def load_bronze(self, lines: DataFrame, as_of: str) -> None:
        """Parse new CSV files into bronze; quarantine bad lines; record loaded names.

        The names are written last. A load that stopped before that is repeated under the
        same number, so its rows replace those it left behind.
        """
        for dataset in csv_lines.LAYOUTS:
            known = inc.read_stored(self.spark, self.p("loaded_files", dataset))
            last = None if known is None else known.agg(F.max(inc.LOAD)).first()[0]
            number, loaded = (last or 0) + 1, _drop_part(known) if last else None
            good, rejected = csv_lines.load_bronze(lines, dataset, as_of, loaded)
            inc.write_load(good.drop("file_id", "line_number"), self.p("bronze", dataset), number)
            inc.write_load(rejected, self.p("quarantine", dataset), number)
            names = csv_lines.loaded_file_names(lines, dataset)
            if loaded is not None:
                names = names.join(loaded, "file_name", "left_anti")
            inc.write_load(names, self.p("loaded_files", dataset), number)

    def next_stamp(self, as_of: str) -> str:
        """``as_of``, or just after the newest load in silver if that is not older: rows are
        found by being newer than the loads before them."""
        marks = [inc.stored_mark(self.spark, self.p("silver", SILVER[d][0])) for d in SILVER]
        newest = max(map(datetime.fromisoformat, marks))
        if datetime.fromisoformat(str(as_of)) > newest:
            return str(as_of)
        return str(newest + timedelta(microseconds=1))

    def upsert_silver(self, as_of: str, full: bool) -> None:
        for dataset, (table, model, keys, time_col) in SILVER.items():
            path = self.p("silver", table)
            bronze = self.read("bronze", dataset)
            mark = inc.EPOCH if full else inc.stored_mark(self.spark, path)
            delta_src = inc.rows_after_high_water(bronze, "load_timestamp", mark)
            new_mark = inc.high_water_mark(delta_src, "load_timestamp")
            if new_mark == inc.EPOCH:
                self.steps.append((table, mark, mark, 0, 0))
                continue
            delta = store(model(delta_src, as_of), "silver-delta")
            self.steps.append((table, mark, new_mark, delta_src.count(), delta.count()))
            if full and inc.path_exists(self.spark, path):
                delta.withColumn(inc.PART, F.year(time_col)).write.mode("overwrite") \
                    .partitionBy(inc.PART).parquet(path)
            else:
                inc.upsert_table(self.spark, path, delta, keys, time_col,
                                 sort_cols=[time_col, "governorate"])
            inc.store_mark(self.spark, path, new_mark)

    def build_dimensions(self, as_of: str, full: bool) -> bool:
        """Build the dimensions when missing, when silver has a governorate that they lack,
        or on a full rebuild; True if rebuilt.

        A new dimension numbers the governorates anew, and the keys of stored facts follow it.
        Meanwhile the facts' marks are reset: if this run stops half-way, the next one derives
        all facts from silver again.
        """
        silver = [self.read("silver", SILVER[d][0]) for d in SILVER]
        if not full and inc.path_exists(self.spark, self.p("gold", "dim_date", "_SUCCESS")):
            known = self.read("gold", "dim_governorate").select(
                F.col("governorate_name").alias("governorate"))
            if wh.all_governorates(*silver).join(known, "governorate", "left_anti").isEmpty():
                return False
        marks = {}
        for table, *_ in FACTS.values():
            if inc.path_exists(self.spark, self.p("gold", table)):
                marks[table] = inc.stored_mark(self.spark, self.p("gold", table))
                inc.store_mark(self.spark, self.p("gold", table), inc.EPOCH)
        dim_gov = store(wh.dim_governorate(*silver, as_of=as_of), "dim-governorate")
        whole = {table: mark for table, mark in marks.items() if mark != inc.EPOCH}
        if whole:
            old = store(self.read("gold", "dim_governorate").select(
                "governorate_name", F.col("governorate_key").alias("old_key")), "old-keys")
            new_keys = old.join(dim_gov, "governorate_name").where(
                "old_key != governorate_key").select("old_key", "governorate_key")
        inc.replace_table(dim_gov, self.p("gold", "dim_governorate"), ["governorate_name"])
        if not full:
            for table, mark in whole.items():
                self._translate_keys(table, store(new_keys, "new-keys"))
                inc.store_mark(self.spark, self.p("gold", table), mark)
        inc.replace_table(wh.dim_date(self.spark, as_of).coalesce(1),
                          self.p("gold", "dim_date"), ["date_value"])
        return True

    def _translate_keys(self, table: str, new_keys: DataFrame) -> None:
        """Give stored facts the new keys of their governorates; all else stays as it is."""
        if new_keys.isEmpty():
            return
        path = self.p("gold", table)
        facts = inc.read_stored(self.spark, path)
        columns = facts.columns
        moved = facts.withColumnRenamed("governorate_key", "old_key").join(
            new_keys, "old_key", "left").withColumn(
                "governorate_key", F.coalesce("governorate_key", "old_key")).select(columns)
        # Stored first, since the write replaces the files that are read.
        (store(moved, "translated-facts").hint("rebalance", inc.PART)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(inc.PART).parquet(path))

    def upsert_facts(self, as_of: str, full: bool) -> None:
        dim_gov = self.read("gold", "dim_governorate")
        dim_date = self.read("gold", "dim_date")
        for dataset, (table, model, key, time_col) in FACTS.items():
            path = self.p("gold", table)
            silver = self.read("silver", SILVER[dataset][0])
            mark = inc.EPOCH if full else inc.stored_mark(self.spark, path)
            delta_src = inc.rows_after_high_water(silver, "load_timestamp", mark)
            new_mark = inc.high_water_mark(delta_src, "load_timestamp")
            facts = self.read("gold", table) if inc.path_exists(self.spark, path) else None
            # What a fact has read is told by the time at which silver made its rows.
            read_before = inc.high_water_mark(facts, "transform_timestamp")
            if new_mark == inc.EPOCH:
                self.steps.append((table, read_before, read_before, 0, 0))
                continue
            fact, rejected = model(delta_src, dim_gov, dim_date, as_of)
            fact = store(fact, "fact-delta")
            self.steps.append((table, read_before,
                               inc.high_water_mark(delta_src, "transform_timestamp"),
                               delta_src.count(), fact.count()))
            if full and inc.path_exists(self.spark, path):
                fact.withColumn(inc.PART, F.year(time_col)).write.mode("overwrite") \
                    .partitionBy(inc.PART).parquet(path)
            else:
                inc.upsert_table(self.spark, path, fact, [key], time_col,
                                 sort_cols=[time_col, "governorate_key"])
            rejected.write.mode("overwrite").parquet(self.p("rejected", table))
            inc.store_mark(self.spark, path, new_mark)

    def write_report(self) -> None:
        """Add what this run did to the reports of all runs."""
        known = self.reports()
        run = 1 if known is None else known.agg(F.max("run")).first()[0] + 1
        rows = self.spark.createDataFrame(
            self.steps, "table_name string, mark_before string, mark_after string, "
                        "rows_read bigint, rows_written bigint")
        inc.append_table(rows.select(
            F.lit(run).cast("int").alias("run"), "table_name",
            *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("mark_before", "mark_after")],
            "rows_read", "rows_written").coalesce(1), self.p("reports"))

    def reports(self) -> DataFrame | None:
        """For each run and table the marks before and after, and the rows read and written."""
        return self.read("reports")

    def run_tests(self) -> DataFrame:
        tables = {"dim_governorate": self.read("gold", "dim_governorate"),
                  "dim_date": self.read("gold", "dim_date"),
                  **{FACTS[d][0]: self.read("gold", FACTS[d][0]) for d in FACTS}}
        report = quality.quality_report(tables)
        report.write.mode("overwrite").parquet(self.p("tests", "report"))
        stored = self.read("tests", "report")
        # The report has one row per declared test (32): only failed tests store rows, and
        # a test that passes again empties what it stored before.
        failed = {f"{r['table_name']}.{r['column_name']}.{r['test']}"
                  for r in stored.where(~F.col("passed")).collect()}
        for name, rows in quality.failing_rows(tables).items():
            if name in failed or inc.path_exists(self.spark, self.p("tests", "failures", name)):
                rows.write.mode("overwrite").parquet(self.p("tests", "failures", name))
        return stored

    def row_counts(self) -> DataFrame:
        parts = []
        for name, where in [(SILVER[d][0], "silver") for d in SILVER] + \
                [("dim_date", "gold"), ("dim_governorate", "gold")] + \
                [(FACTS[d][0], "gold") for d in FACTS]:
            df = self.read(where, name)
            parts.append(df.agg(F.lit(name).alias("table_name"),
                                F.count(F.lit(1)).alias("row_count")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def refresh(spark: SparkSession, warehouse_dir: str, bronze: dict[str, DataFrame],
            listing: DataFrame | None, lines: DataFrame | None, as_of: str,
            full: bool = False, landing_root: str | None = None) -> DataFrame:
    """One refresh run; returns the row count of every written table."""
    use_utc(spark)
    w = Warehouse(spark, warehouse_dir)
    w.seed_bronze(bronze)
    if listing is not None:
        w.land(listing, landing_root)
    if lines is not None:
        as_of = w.next_stamp(as_of)
        w.load_bronze(lines, as_of)
    w.upsert_silver(as_of, full)
    w.build_dimensions(as_of, full)
    w.upsert_facts(as_of, full)
    w.write_report()
    w.run_tests()
    return w.row_counts()


# Stamps of the two runs the job performs by default.
FIRST_RUN_AS_OF = "2025-04-01 00:00:00"
SECOND_RUN_AS_OF = "2025-04-02 00:00:00"


def warehouse_refresh(spark: SparkSession, root: str, full: bool = False,
                      warehouse_dir: str | None = None,
                      as_of: str = SECOND_RUN_AS_OF) -> DataFrame:
    """Refresh a warehouse from the tables under ``root`` and return its row counts.

    Without ``warehouse_dir`` a new warehouse is created below the shared work
    folder and built from the existing bronze tables first; the run at
    ``as_of`` then lands and loads the incoming CSV files incrementally (or
    rebuilds everything when ``full``).
    """
    use_utc(spark)
    bronze = {d: read_table(spark, root, f"bronze_{d}") for d in SILVER}
    listing = read_table(spark, root, "landing_files")
    lines = read_table(spark, root, "raw_csv_lines")
    if warehouse_dir is None:
        warehouse_dir = new_work_dir(spark, "warehouse")
        refresh(spark, warehouse_dir, bronze, None, None, FIRST_RUN_AS_OF)
    return refresh(spark, warehouse_dir, bronze, listing, lines, as_of, full)


# Stamp of a run that brings the later loads.
LATER_RUN_AS_OF = "2025-06-01 00:00:00"


def _two_runs(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    """A warehouse built from the bronze tables and then refreshed with the later loads; and its
    governorates before those."""
    use_utc(spark)
    folder = new_work_dir(spark, "warehouse")
    refresh(spark, folder, {d: read_table(spark, root, f"bronze_{d}") for d in SILVER}, None, None,
            FIRST_RUN_AS_OF)
    w = Warehouse(spark, folder)
    before = store(w.read("gold", "dim_governorate").select("governorate_name"), "governorates")
    for dataset in SILVER:
        inc.write_load(read_table(spark, root, f"later_{dataset}"), w.p("bronze", dataset), 1)
    refresh(spark, folder, {}, None, None, LATER_RUN_AS_OF)
    return w, before


def warehouse_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """What two refreshes did, the second after later loads: marks and rows for each table."""
    return _two_runs(spark, root)[0].reports()


def new_governorates(w: Warehouse, before: DataFrame) -> DataFrame:
    """The governorates that aren't in ``before``, with the number of their rows in each fact."""
    found = w.read("gold", "dim_governorate").join(before, "governorate_name", "left_anti").select(
        "governorate_key", "governorate_name", "region")
    for table, *_ in FACTS.values():
        counts = w.read("gold", table).groupBy("governorate_key").agg(
            F.count(F.lit(1)).alias(f"{table.removeprefix('fact_')}_facts"))
        found = found.join(counts, "governorate_key", "left")
    return found.na.fill(0)


def onboard_governorates(spark: SparkSession, root: str) -> DataFrame:
    """Bring governorates that later loads name first into a warehouse, with all their facts."""
    return new_governorates(*_two_runs(spark, root))
