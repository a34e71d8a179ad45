"""Markup attributes, car returns and absent classes on small made-up rows."""

import datetime

from ridgeline.operators import bayes, rentals


def test_returns_are_closed_or_rejected(spark):
    day = datetime.date(2026, 3, 1)
    cars = spark.createDataFrame([(1, 2), (2, 2)], "car_id long, status int")
    open_rentals = spark.createDataFrame([(10, 1, 5, 1, day, None), (11, 1, 6, 1, day, None), (12, 2, 5, 1, day, None)],
                                         "rental_id long, car_id long, customer_id long, status int, rent_date date, return_date date")
    requests = spark.createDataFrame([(10, 5), (11, None), (12, 5), (99, 5)], "rental_id long, customer_id long")
    new_cars, new_rentals, rejected = rentals.apply_returns(cars, open_rentals, requests, "2026-03-02")
    assert {r.car_id: r.status for r in new_cars.collect()} == {1: 2, 2: 1}
    assert {r.rental_id: r.status for r in new_rentals.collect()} == {10: 2, 11: 1, 12: 2}
    assert {r.rental_id: r.reason for r in rejected.collect()} == {11: "customer does not match", 99: "no current rental"}


def test_a_class_without_rows_stays_in_the_model(spark):
    rows = spark.createDataFrame([(1, "food"), (2, "sport"), (3, "sport")], "post_id long, label string")
    terms = spark.createDataFrame([(1, 0, "soup"), (2, 0, "goal"), (3, 0, "match")], "post_id long, pos int, term string")
    model = bayes.fit(rows, terms, "post_id", classes=("food", "other", "sport"))
    assert [r.label for r in model.labels.orderBy("label_index").collect()] == ["food", "other", "sport"]
    assert model.likelihood.count() == 9 and bayes.likeliest_class(model) == "sport"
