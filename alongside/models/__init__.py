"""Model training and inference. Each saved model is written to a new folder with a `report.json` of its metrics."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from alongside.sources import files


def write_report(spark: SparkSession, folder: str, report: Mapping) -> None:
    files.write_text_atomically(
        spark, f"{folder}/report.json", json.dumps(report, indent=1)
    )


def read_report(spark: SparkSession, folder: str) -> dict:
    return json.loads(files.read_text(spark, f"{folder}/report.json"))
