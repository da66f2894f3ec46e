"""Replay a captured table as a stream of batches, with each row in exactly one batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from nightledger.functions.times import SECOND, period_number
from nightledger.session import run_concurrently
from nightledger.storage.folders import Folder
from nightledger.storage.scratch import scratch_path


class ArrivalBatches:
    """Split ``df`` into ``num_batches`` of similar size, numbered by ascending event time (the ``moment`` column).

    Rows with the same timestamp share a batch, and rows with a null timestamp go to batch 0.
    """

    def __init__(self, df: DataFrame, moment: str, num_batches: int) -> None:
        spark = df.sparkSession
        self._reader = spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self._folder = Folder(spark, scratch_path(spark, "arrivals"))
        self._folder.make("inbox")

        seconds_expr = period_number(moment, SECOND)
        quantiles = ", ".join(
            f"{batch_index / num_batches}D" for batch_index in range(1, num_batches)
        )
        boundaries = (
            df.selectExpr(
                f"percentile_approx({seconds_expr}, array({quantiles}), 100)"
            ).first()[0]
            or []
        )
        batch_expr = " + ".join(
            [
                "0",
                *(f"if({seconds_expr} > {boundary}L, 1, 0)" for boundary in boundaries),
            ]
        )

        def write_batch(batch_index: int) -> None:
            df.where(f"{batch_expr} = {batch_index}").write.parquet(
                f"{self._folder.uri}/waiting/{batch_index}"
            )

        run_concurrently(
            spark,
            [partial(write_batch, batch_index) for batch_index in range(num_batches)],
        )

    def deliver(self, batch_index: int) -> None:
        self._folder.rename(f"waiting/{batch_index}", f"inbox/{batch_index}")

    def stream(self) -> DataFrame:
        return self._reader.parquet(f"{self._folder.uri}/inbox")
