"""Car rental tables: faceted search over available cars, rental listings, checkouts and returns.

Changes return new snapshots of the cars and rentals tables (and the rejected
requests) instead of updating rows in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FACETS = ("make", "model", "size", "year_made", "color")
AVAILABLE, RENTED = 1, 2
CURRENT, RETURNED = 1, 2


def resolve_terms(cars: DataFrame, terms: list[str], facets: tuple[str, ...] = FACETS) -> dict[str, str]:
    """Each term's facet: the first facet, in ``facets`` order, where some car's value equals the term.

    Terms found in no facet are left out. The facet values are unpivoted and joined
    to the few terms; only the resolved pairs (one per term) reach the driver.
    """
    values = cars.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(f).alias("facet"), F.lower(F.col(f).cast("string")).alias("value"))
        for i, f in enumerate(facets)
    ])).alias("v")).select("v.*")
    wanted = cars.sparkSession.createDataFrame([(t.lower(),) for t in terms], "value string")
    hits = values.join(F.broadcast(wanted), "value").groupBy("value").agg(F.min_by("facet", "rank").alias("facet"))
    return {r["value"]: r["facet"] for r in hits.collect()}


def faceted_search(cars: DataFrame, terms: list[str], facets: tuple[str, ...] = FACETS) -> DataFrame:
    """Available cars whose resolved facet holds every term as a case-insensitive substring."""
    resolved = resolve_terms(cars, terms, facets)
    cond: Column = F.col("status") == AVAILABLE
    for t in terms:
        facet = resolved.get(t.lower())
        if facet is None:
            return cars.limit(0)
        cond = cond & F.lower(F.col(facet).cast("string")).contains(t.lower())
    return cars.where(cond)


def rentals_view(rentals: DataFrame, cars: DataFrame, customers: DataFrame) -> DataFrame:
    """Rentals with their car and customer: rental_id, status, customer_id, customer_name, car and dates."""
    return (
        rentals.join(cars.select("car_id", "make", "model", "year_made", "size"), "car_id")
        .join(customers.select(F.col("customer_id"), F.col("name").alias("customer_name")), "customer_id")
        .select("rental_id", "status", "customer_id", "customer_name", "car_id", "make", "model", "year_made",
                "size", "rent_date", "return_date")
    )


def apply_checkouts(cars: DataFrame, rentals: DataFrame, requests: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cars, rentals, rejected) after checkout requests (request_id, car_id, customer_id, requested_at).

    A request is valid when it names a customer and an available car and no rental bears
    its number. Of several valid requests for one car the earliest (then smallest
    request_id) wins. The car becomes rented and a current rental is added with
    rental_id = request_id, dated ``as_of``: a date or a column of the requests.
    """
    known = cars.select("car_id", F.coalesce(F.col("status") == AVAILABLE, F.lit(False)).alias("_free"))
    used = rentals.select(F.col("rental_id").alias("request_id"), F.lit(True).alias("_used")).distinct()
    checked = requests.join(known, "car_id", "left").join(used, "request_id", "left").withColumn(
        "reason", F.when(F.col("customer_id").isNull(), "no customer").when(F.col("_free").isNull(), "unknown car")
        .when(F.col("_used"), "number already in use").when(~F.col("_free"), "car not available")
    )
    first = checked.where(F.col("reason").isNull()).groupBy("car_id").agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias("_first")
    )
    decided = checked.join(first, "car_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("request_id") != F.col("_first"), "car already taken"))
    )
    ok = decided.where(F.col("reason").isNull())
    rejected = decided.where(F.col("reason").isNotNull()).select(
        "request_id", "car_id", "customer_id", "requested_at", "reason"
    )
    added = ok.select(
        F.col("request_id").alias("rental_id"), F.lit(CURRENT).alias("status"), "customer_id", "car_id",
        F.lit(as_of).cast("date").alias("rent_date"), F.lit(None).cast("date").alias("return_date"),
    )
    taken = ok.select("car_id", F.lit(True).alias("_taken"))
    new_cars = cars.join(taken, "car_id", "left").withColumn(
        "status", F.when(F.col("_taken"), F.lit(RENTED)).otherwise(F.col("status"))
    ).drop("_taken")
    return new_cars, rentals.unionByName(added.select(*rentals.columns)), rejected


def apply_returns(cars: DataFrame, rentals: DataFrame, returns: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cars, rentals, rejected) after returns (rental_id, customer_id).

    A return closes a current rental when the customer matches: status 2 and return date
    ``as_of`` (a date or a column of the returns; the earliest if it is returned twice); its car becomes available unless another rental of it is current. Other
    returns are rejected with a reason, those without a customer too.
    """
    current = rentals.where(F.col("status") == CURRENT).select("rental_id", F.col("customer_id").alias("_owner"), "car_id", F.lit(True).alias("_current"))
    checked = returns.join(current, "rental_id", "left")
    ok = checked.where(F.col("_owner") == F.col("customer_id")).groupBy("rental_id", "car_id").agg(
        F.min(F.lit(as_of).cast("date")).alias("_on")
    )
    rejected = checked.where(~F.coalesce(F.col("_owner") == F.col("customer_id"), F.lit(False))).select(
        *returns.columns,
        F.when(F.col("_current").isNull(), "no current rental").otherwise("customer does not match").alias("reason"),
    )
    closed = ok.select("rental_id", "_on", F.lit(True).alias("_closed"))
    new_rentals = rentals.join(closed, "rental_id", "left").select(
        *[
            F.when(F.col("_closed"), F.lit(RETURNED)).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(F.col("_closed"), F.col("_on")).otherwise(F.col("return_date")).alias("return_date")
            if c == "return_date" else F.col(c)
            for c in rentals.columns
        ]
    )
    still_out = new_rentals.where(F.col("status") == CURRENT).select("car_id")
    freed = ok.join(still_out, "car_id", "left_anti").select("car_id", F.lit(True).alias("_freed")).distinct()
    new_cars = cars.join(freed, "car_id", "left").withColumn(
        "status", F.when(F.col("_freed"), F.lit(AVAILABLE)).otherwise(F.col("status"))
    ).drop("_freed")
    return new_cars, new_rentals, rejected
