"""The full refresh: land, build trusted, build refined, publish; resumable after a stop.

Each refresh run writes into its own folder ``<root>/runs/<run_id>``.  A step records a
marker table when it completes, and a stopped run is resumed by running only the steps
without a marker.  Readers follow ``<root>/current``, whose newest version names
the last run whose every step completed; a new version is added only at the end of a
run, so storage never mixes reports of two runs.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epizone.plans import ingest, refined, trusted
from epizone.sources.versions import read_last_batch, write_batch

STEPS = ("land_cases", "extract_indicators", "build_trusted", "build_refined")

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
])


@dataclass
class RefreshSources:
    """Where a refresh reads: the fetched case file and the indicator table."""

    cases: str
    cases_format: str
    indicators: DataFrame


@dataclass
class RefreshRun:
    """Paths of one refresh run under the refresh root."""

    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @property
    def base(self) -> str:
        return f"{self.root}/runs/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def marker(self, step: str) -> str:
        return f"{self.base}/_steps/{step}"


def _done(spark: SparkSession, run: RefreshRun, step: str) -> bool:
    try:
        return spark.read.parquet(run.marker(step)).limit(1).count() == 1
    except AnalysisException:
        return False


def _mark(spark: SparkSession, run: RefreshRun, step: str, detail: str) -> None:
    spark.createDataFrame([(step, detail)], "step string, detail string").write.mode(
        "overwrite").parquet(run.marker(step))


def _run_step(spark: SparkSession, run: RefreshRun, step: str, sources: RefreshSources) -> str:
    if step == "land_cases":
        return ingest.land_case_file(spark, sources.cases, run.path("raw/cases"),
                                     sources.cases_format)
    if step == "extract_indicators":
        return ingest.extract_table(sources.indicators, run.path("raw/indicators"))
    if step == "build_trusted":
        build = trusted.build_trusted(spark, run.path("raw/cases"), run.path("raw/indicators"),
                                      run.path("trusted/joined"), run.path("trusted/analytics"),
                                      source_format="csv")
        return build.trusted_path
    if step == "build_refined":
        result = refined.build_refined(spark, run.path("trusted/joined"), run.path("refined"))
        return "skipped: " + ",".join(result.skipped) if result.skipped else "all written"
    raise ValueError(f"unknown step {step}")


def run_refresh(spark: SparkSession, run: RefreshRun, sources: RefreshSources,
                attempt: int = 1, stop_after: str | None = None) -> list[tuple]:
    """Run (or resume) the steps of ``run`` in order; stop at the first failure.

    Steps already marked done are skipped.  ``stop_after`` ends the attempt after that
    step, as an interrupted run would.  On success the run is published as current.
    Returns log rows (run_id, attempt, step, status, detail).
    """
    log = []
    for step in STEPS:
        if _done(spark, run, step):
            log.append((run.run_id, attempt, step, "already_done", None))
        else:
            try:
                detail = _run_step(spark, run, step, sources)
            except Exception as exc:  # the failed step is reported and the run stops
                log.append((run.run_id, attempt, step, "failed", f"{type(exc).__name__}: {exc}"))
                return log
            _mark(spark, run, step, detail)
            log.append((run.run_id, attempt, step, "done", detail))
        if stop_after == step:
            log.append((run.run_id, attempt, "publish", "stopped", None))
            return log
    publish(spark, run)
    log.append((run.run_id, attempt, "publish", "done", run.base))
    return log


POINTER_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()),
                               T.StructField("base", T.StringType())])


def publish(spark: SparkSession, run: RefreshRun) -> None:
    """Point ``<root>/current`` at a completed run.

    Each publication adds a new pointer version (numbered by the publishing time), so an
    interrupted publication leaves the previous pointer in force.
    """
    pointer = spark.createDataFrame([(run.run_id, run.base)], POINTER_SCHEMA)
    write_batch(pointer, f"{run.root}/current", time.time_ns() // 1000)


def current_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the published run, or None before the first completed run."""
    try:
        row = read_last_batch(spark, f"{root}/current", POINTER_SCHEMA).first()
    except (AnalysisException, LookupError):
        return None
    return row["base"] if row else None


def log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Step log rows as a DataFrame."""
    return spark.createDataFrame(rows, LOG_SCHEMA)
