"""Cutover validation: check that the daily jobs produce the same results on the source and the migrated target."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.reconcile import compare
from roadledger.plans.etl.nightly import run_nightly_load
from roadledger.plans.quality.checks import find_violations
from roadledger.plans.reports.publish import publish_reports
from roadledger.plans.warehouse import model
from roadledger.session import run_concurrently
from roadledger.sources.store import Store
from roadledger.sources.tables import (
    MigratedSource,
    Source,
    read_tables,
    create_small_dataframe,
)


class CutoverMismatchError(RuntimeError):
    """Raised when a job's output differs between the source and the target."""


def validate_cutover(
    spark: SparkSession, source: Source, target: str, output: str, run_time: datetime
) -> DataFrame:
    """Run the reports, checks and nightly load on the source and target, and return each output's row counts.

    Outputs are kept under ``<output>/source`` and ``<output>/target``, so the daily jobs can resume from the latter.
    Raises ``CutoverMismatchError`` if any differ. An incomplete migration is rejected before anything is written.
    """
    sides = {"source": source, "target": MigratedSource(target)}
    sides["target"].finished(spark)
    tasks = {
        side: partial(
            _compute_daily_outputs, spark, sides[side], f"{output}/{side}", run_time
        )
        for side in sides
    }
    expected, actual = run_concurrently(spark, tasks).values()
    diffs = run_concurrently(
        spark,
        {name: partial(compare, expected[name], actual[name]) for name in expected},
    )
    if mismatches := {
        name: diff.differing_rows for name, diff in diffs.items() if diff.differing_rows
    }:
        raise CutoverMismatchError(
            f"rows that differ between source and target: {mismatches}"
        )
    schema = "output_name string, source_rows bigint, target_rows bigint, differing_rows bigint"
    return create_small_dataframe(
        spark, ((name, *diff[:3]) for name, diff in diffs.items()), schema
    )


def _compute_daily_outputs(
    spark: SparkSession, source: Source, output: str, run_time: datetime
) -> dict[str, DataFrame]:
    violations = find_violations(
        *read_tables(spark, source, "vehicles", "trips", "deliveries")
    )
    results = run_concurrently(
        spark,
        {
            "reports": partial(
                publish_reports, spark, source, f"{output}/reports", run_time.date()
            ),
            "checks": partial(
                Store(spark, f"{output}/quality").publish,
                "quality_violation_rows",
                violations,
            ),
            "load": partial(
                run_nightly_load, spark, source, f"{output}/warehouse", run_time
            ),
        },
    )
    return {
        **{
            name: results["reports"].read(name)
            for name in sorted(results["reports"].tables)
        },
        "quality_violation_rows": results["checks"],
        "daily_delivery_etl": Store(spark, f"{output}/warehouse").read(
            model.FACT_TABLE
        ),
    }
