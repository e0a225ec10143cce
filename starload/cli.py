"""Load the warehouse and publish both reports, as configured in a settings file."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from starload.plans.settings import Settings, SettingsError, run_with_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and print a one-line JSON summary, including the elapsed time."""
    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    parser.add_argument(
        "settings", type=Path, help="JSON file with sources, target and chunk size"
    )
    parser.add_argument(
        "--run-id", help="names the run; give it again to restart a stopped run"
    )
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_json(args.settings.read_text(encoding="utf-8"))
        settings = replace(settings, run_id=args.run_id or settings.run_id)
    except (OSError, SettingsError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    result = run_with_settings(_session(), settings)
    summary = {
        "run_id": result.run_id,
        "first_batch": result.batches[0] if result.batches else None,
        "batches": len(result.batches),
        "malformed_times": result.malformed_times,
        "elapsed_seconds": round(result.elapsed_seconds, 4),
    }
    print(json.dumps(summary))


def _session() -> SparkSession:
    """Return a session with a persistent Hive catalog, so later runs can see this run's tables."""
    builder = SparkSession.builder.appName("starload").config(
        "spark.ui.enabled", "false"
    )
    return builder.enableHiveSupport().getOrCreate()
