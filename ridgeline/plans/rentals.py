"""Car rental jobs: requests to rent a car and to bring one back, applied to the car and rental tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rentals as rt
from ..operators import text as tx
from ..session import run_folder
from ..sources.tables import read_table


def _requests(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Requests of one kind; redeliveries of a request count once."""
    return tx.distinct_by(read_table(spark, base_dir, "car_requests").where(F.col("kind") == kind), "request_id")


def _cars_and_rentals(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (tx.distinct_by(read_table(spark, base_dir, "cars"), "car_id"),
            tx.distinct_by(read_table(spark, base_dir, "rentals"), "rental_id"))


def _saved_rentals(spark: SparkSession, tables: tuple[DataFrame, DataFrame, DataFrame], out: str) -> DataFrame:
    for name, table in zip(("cars", "rentals", "rejected"), tables):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/rentals")


def apply_checkouts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rentals after the checkout requests; also saves the cars and the rejected requests.

    A car goes to the earliest valid request for it, and the rental starts on the day of the request.
    """
    cars, rentals = _cars_and_rentals(spark, base_dir)
    tables = rt.apply_checkouts(cars, rentals, _requests(spark, base_dir, "checkout").select(
        "request_id", "car_id", "customer_id", "requested_at"), F.col("requested_at"))
    return _saved_rentals(spark, tables, run_folder(spark, "apply_checkouts", out_dir))


def apply_returns(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rentals after the return requests; also saves the cars and the rejected requests.

    A rental ends on the day its customer first asked to return it.
    """
    cars, rentals = _cars_and_rentals(spark, base_dir)
    tables = rt.apply_returns(cars, rentals, _requests(spark, base_dir, "return").select(
        "request_id", "rental_id", "customer_id", "requested_at"), F.col("requested_at"))
    return _saved_rentals(spark, tables, run_folder(spark, "apply_returns", out_dir))
