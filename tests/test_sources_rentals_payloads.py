import datetime


from ridgeline.operators import rentals as rt
from ridgeline.sources import nested
from ridgeline.streaming import payloads as pl


def test_weather_numbers_that_do_not_parse_become_null(spark):
    rows = [('{"query": {"count": 1, "results": {"channel": {"units": {"temperature": "C"}, '
             '"item": {"condition": {"code": "x7", "temp": "12.5", "text": "Sunny"}}}}}, "event_id": 1}',),
            ('{"query": {"count": 0, "results": null}, "event_id": 2}',)]
    got = nested.flatten_observations(spark.createDataFrame(rows, "json string")).collect()
    assert [tuple(r) for r in got] == [(1, None, 12.5, "Sunny", "C")]


def test_xml_values_skip_error_responses(spark):
    rows = [(1, "<results><status>OK</status><k><text>a &amp; b</text><text>c</text></k></results>"),
            (2, "<results><status>ERROR</status><k><text>z</text></k></results>")]
    got = nested.xml_values(spark.createDataFrame(rows, "doc_id long, xml string"), "doc_id", "xml", "text").collect()
    assert [tuple(r) for r in got] == [(1, 0, "a & b"), (1, 1, "c")]


def _cars(spark):
    return spark.createDataFrame(
        [(1, "acme", "zip", "red", "economy", 2001, 1), (2, "acme", "zip", "dark red", "economy", 2001, 1),
         (3, "red", "bolt", "blue", "economy", 2001, 1), (4, "acme", "zip", "red", "economy", 2001, 2)],
        "car_id long, make string, model string, color string, size string, year_made int, status int",
    )


def test_faceted_search_resolves_terms_to_first_facet(spark):
    cars = _cars(spark)
    # 'red' is a make value, so it resolves to make (earlier than color)
    assert [r.car_id for r in rt.faceted_search(cars, ["red"]).collect()] == [3]
    assert rt.faceted_search(cars, ["unknown", "economy"]).count() == 0
    assert sorted(r.car_id for r in rt.faceted_search(cars, ["ZIP", "2001"]).collect()) == [1, 2]


def test_checkout_and_return_rules(spark):
    cars = _cars(spark)
    rentals = spark.createDataFrame([(10, 1, 5, 4, datetime.date(2026, 1, 1), None)],
                                    "rental_id long, status int, customer_id long, car_id long, rent_date date, return_date date")
    reqs = spark.createDataFrame(
        [(100, 1, 7, datetime.datetime(2026, 3, 1)), (101, 1, 8, datetime.datetime(2026, 3, 2)),
         (102, 4, 9, datetime.datetime(2026, 3, 1))],
        "request_id long, car_id long, customer_id long, requested_at timestamp",
    )
    day = datetime.date(2026, 3, 30)
    new_cars, new_rentals, rejected = rt.apply_checkouts(cars, rentals, reqs, day)
    assert {r.request_id: r.reason for r in rejected.collect()} == {101: "car already taken", 102: "car not available"}
    assert {r.car_id: r.status for r in new_cars.collect()}[1] == rt.RENTED
    assert new_rentals.where("rental_id = 100 AND status = 1").count() == 1
    returns = spark.createDataFrame([(10, 6), (10, 5), (11, 5)], "rental_id long, customer_id long")
    cars2, rentals2, rej2 = rt.apply_returns(new_cars, new_rentals, returns, day)
    assert {(r.rental_id, r.reason) for r in rej2.collect()} == {(10, "customer does not match"), (11, "no current rental")}
    closed = rentals2.where("rental_id = 10").first()
    assert (closed.status, closed.return_date) == (rt.RETURNED, day)
    assert {r.car_id: r.status for r in cars2.collect()}[4] == rt.AVAILABLE


def test_payloads_need_every_valid_chunk(spark):
    import base64
    text = "héllo world " * 20
    b = base64.b64encode(text.encode()).decode()
    parts = [b[i:i + 76] for i in range(0, len(b), 76)]
    rows = [(1, i, len(parts), p) for i, p in enumerate(parts)] + [(1, 0, len(parts), parts[0])]
    rows += [(2, i, len(parts), p) for i, p in enumerate(parts[:-1])]
    rows += [(3, i, len(parts), ("!!" + p) if i == 0 else p) for i, p in enumerate(parts)]
    df = spark.createDataFrame(rows, "message_id long, seq int, n_chunks int, chunk string")
    got = {r.message_id: (r.complete, r.payload) for r in pl.assemble(pl.gather(df)).collect()}
    assert got[1] == (True, bytearray(text.encode()))
    assert got[2] == (False, None) and got[3] == (False, None)
