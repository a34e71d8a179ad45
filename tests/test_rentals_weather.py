"""Car requests and weather lookups over the tables, against SQL and against the rules they state."""

import tempfile

import pytest
from pyspark.sql import functions as F
from support import assert_matches_sql, data_dir

from ridgeline.plans import rentals, weather
from ridgeline.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_weather_for_places_matches_sql(spark, size):
    got = weather.weather_for_places(spark, data_dir(size))
    assert not got.isEmpty()
    assert_matches_sql(got, data_dir(size), weather.WEATHER_FOR_PLACES_SQL)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_each_checkout_adds_a_rental_or_is_rejected(spark, size):
    out = tempfile.mkdtemp(prefix="checkouts-")
    after = rentals.apply_checkouts(spark, data_dir(size), out)
    before = read_table(spark, data_dir(size), "rentals").select("rental_id").distinct()
    added = after.join(before, "rental_id", "left_anti")
    asked = read_table(spark, data_dir(size), "car_requests").where("kind = 'checkout'").select("request_id").distinct().count()
    assert added.count() > 0 and added.count() + spark.read.parquet(f"{out}/rejected").count() == asked
    free = read_table(spark, data_dir(size), "cars").where("status = 1").select("car_id").distinct()
    assert added.join(free, "car_id", "left_semi").select("car_id").distinct().count() == added.count()
    rented = spark.read.parquet(f"{out}/cars").join(added.select("car_id"), "car_id", "left_semi")
    assert rented.where("status <> 2").isEmpty()


def test_returns_close_rentals_of_their_customer(spark, medium):
    out = tempfile.mkdtemp(prefix="returns-")
    after = rentals.apply_returns(spark, medium, out).alias("n")
    before = read_table(spark, medium, "rentals").alias("o")
    closed = after.join(before, "rental_id").where("n.status = 2 AND o.status = 1")
    asked = read_table(spark, medium, "car_requests").where("kind = 'return'")
    valid = asked.join(before.where("status = 1"), ["rental_id", "customer_id"]).groupBy("rental_id").agg(
        F.min(F.to_date("requested_at")).alias("day"))
    assert closed.count() == valid.count() > 0
    assert closed.join(valid, "rental_id").where("n.return_date <> day").isEmpty()
    assert after.count() == before.count()
