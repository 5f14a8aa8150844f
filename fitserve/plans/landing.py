"""Jobs over landed CSV lines, each taking `(spark, folder)`."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.operators.catalog import upsert_movie_catalog as _upsert
from fitserve.plans.outputs import write_table
from fitserve.plans.store import path_exists
from fitserve.session import new_run_dir
from fitserve.sources import landing
from fitserve.sources.tables import read_table

BEGUN_SCHEMA = "load string, file_name string"
REPORT_SCHEMA = "file_name string, kind string, lines bigint, header_lines bigint, accepted bigint, rejected bigint"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines without any copy of their file's header."""
    return landing.drop_header_lines(_lines(spark, folder))


def read_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings from landed rating files."""
    return landing.read_rating_files(_lines(spark, folder))


def read_movie_files(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows from landed movie files."""
    return landing.read_movie_files(_lines(spark, folder))


def read_specimen_files(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements from landed specimen files."""
    return landing.read_specimen_files(_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Landed lines no reader accepts, written to a quarantine table."""
    quarantine = quarantine or new_run_dir(spark, "line-quarantine")
    return write_table(landing.quarantine_bad_lines(_lines(spark, folder)), quarantine)


def upsert_movie_catalog(spark: SparkSession, folder: str, catalog: str | None = None) -> DataFrame:
    """The catalog after applying landed movie lines, last line winning, written as the current
    catalog; the same files always give the same catalog."""
    catalog = catalog or new_run_dir(spark, "catalog")
    merged = _upsert(read_table(spark, folder, "movies"), landing.read_movie_files(_lines(spark, folder)))
    return write_table(merged, catalog)


def ingest_landing_files(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load every landed file not loaded before and report per file what was accepted.

    Accepted ratings and specimens are appended to `<store>/ratings` and `<store>/specimens`,
    movie lines are merged into a new catalog version, rejected lines go to `<store>/quarantine`,
    and the per-file report is appended to `<store>/loaded_files` last, which marks the files as
    loaded. Before all that, `<store>/begun_loads` gets the names of the load's files. A later run
    first finishes a load that was begun, with the same files in the same folders, so no row is
    added twice even if more files have landed since.
    """
    store = store or new_run_dir(spark, "landing")
    lines = _lines(spark, folder)
    begun = _stored(spark, store, "begun_loads", BEGUN_SCHEMA)
    loaded = _stored(spark, store, "loaded_files", REPORT_SCHEMA).select("file_name")
    unfinished = begun.join(loaded, "file_name", "left_anti")
    loads = [r["load"] for r in unfinished.select("load").distinct().orderBy("load").collect()]
    new = lines.select("file_name").distinct().join(begun.select("file_name").unionByName(loaded), "file_name", "left_anti")
    key = new.agg(F.bit_xor(F.xxhash64("file_name")).alias("k")).first()["k"]
    if key is not None:
        load = f"load={key & 0xFFFFFFFFFFFF:012x}"
        new.select(F.lit(load).alias("load"), "file_name").write.mode("append").parquet(os.path.join(store, "begun_loads"))
        loads.append(load)
    for load in loads:
        files = _stored(spark, store, "begun_loads", BEGUN_SCHEMA).where(F.col("load") == load).select("file_name")
        _finish_load(spark, folder, store, load, lines.join(files, "file_name", "left_semi"))
    if not loads:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(*(os.path.join(store, "reports", load) for load in loads))


def _stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """A table of the landing store, empty before its first row is written."""
    path = os.path.join(store, name)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _finish_load(spark: SparkSession, folder: str, store: str, load: str, lines: DataFrame) -> None:
    """Write all of a load's tables into folders of its own, then mark its files as loaded."""
    staged_path = os.path.join(store, "staging", load)
    landing.line_status(lines).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    landing.parse_accepted(staged, landing.RATINGS).write.mode("overwrite").parquet(os.path.join(store, "ratings", load))
    landing.parse_accepted(staged, landing.SPECIMENS).write.mode("overwrite").parquet(os.path.join(store, "specimens", load))
    staged.where(F.col("status") == "rejected").select("file_name", "line_no", "line").write.mode("overwrite").parquet(
        os.path.join(store, "quarantine", load)
    )
    current = current_catalog(spark, folder, store, before=load)
    merged = _upsert(current, landing.parse_accepted(staged, landing.MOVIES))
    merged.write.mode("overwrite").parquet(os.path.join(store, "catalog", load))
    version = spark.createDataFrame([(load, dt.datetime.now(dt.timezone.utc))], "load string, created_at timestamp")
    version.coalesce(1).write.mode("append").parquet(os.path.join(store, "catalog_versions"))
    report = landing.file_report(staged).select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")])
    report.write.mode("overwrite").parquet(os.path.join(store, "reports", load))
    spark.read.parquet(os.path.join(store, "reports", load)).write.mode("append").parquet(os.path.join(store, "loaded_files"))


def current_catalog(spark: SparkSession, folder: str, store: str, before: str | None = None) -> DataFrame:
    """The newest merged catalog of a landing store (other than load `before`), or the given
    `movies` table before any load."""
    versions = os.path.join(store, "catalog_versions")
    if path_exists(spark, versions):
        recorded = spark.read.schema("load string, created_at timestamp").parquet(versions)
        if before is not None:
            recorded = recorded.where(F.col("load") != before)
        row = recorded.orderBy(F.desc("created_at")).first()
        if row is not None:
            return spark.read.parquet(os.path.join(store, "catalog", row["load"]))
    return read_table(spark, folder, "movies")
