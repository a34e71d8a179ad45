"""Explicit schemas of the input tables and readers for them.

Tables are one Parquet dataset per name below a base folder. Reading with a declared
schema keeps jobs independent of what a writer inferred and fails loudly on drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.stages import is_single_file

_L, _I, _D, _S, _B, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "posts": _schema(
        ("post_id", _L), ("user_id", _L), ("ts", _TS), ("lang", _S), ("text", _S),
        ("hashtags", T.ArrayType(_S)), ("is_repost", _B), ("is_reply", _B), ("has_link", _B), ("has_image", _B),
    ),
    "friend_lists": _schema(("user_id", _L), ("friends", T.ArrayType(_L))),
    "catalog_items": _schema(("item_id", _L), ("title", _S), ("topic", _S)),
    "ratings": _schema(("user_id", _L), ("item_id", _L), ("rating", _D), ("ts", _L)),
    "readings": _schema(
        ("reading_id", _L), ("device_id", _L), ("sensor", _S), ("ts", _TS), ("sensor_values", T.ArrayType(_D)),
    ),
    "media": _schema(
        ("media_id", _L), ("username", _S), ("caption", _S), ("tag", _S), ("link", _S), ("created_at", _TS),
    ),
    "descriptors": _schema(("image_id", _L), ("kp", _I), ("features", T.ArrayType(_D))),
    "clips": _schema(("clip_id", _L), ("file_name", _S), ("label", _S), ("sample_rate", _D)),
    "samples": _schema(("clip_id", _L), ("pos", _L), ("amp", _D)),
    "members": _schema(
        ("user_id", _S), ("first_name", _S), ("last_name", _S), ("is_admin", _B), ("priority", _I),
        ("submitted_at", _TS),
    ),
    "bookings": _schema(
        ("booking_id", _L), ("studio_id", _I), ("start_ts", _TS), ("end_ts", _TS), ("user_id", _S),
        ("status", _I), ("requested_at", _TS),
    ),
    "decisions": _schema(("booking_id", _L), ("decision", _S), ("admin_id", _S), ("decided_at", _TS)),
    "cars": _schema(
        ("car_id", _L), ("make", _S), ("model", _S), ("year_made", _I), ("color", _S), ("size", _S), ("status", _I),
    ),
    "rentals": _schema(
        ("rental_id", _L), ("car_id", _L), ("customer_id", _L), ("status", _I), ("rent_date", T.DateType()),
        ("return_date", T.DateType()),
    ),
    "car_requests": _schema(
        ("request_id", _L), ("kind", _S), ("car_id", _L), ("rental_id", _L), ("customer_id", _L), ("requested_at", _TS),
    ),
    "weather_log": _schema(
        ("entry_id", _L), ("kind", _S), ("name", _S), ("place_id", _L), ("logged_at", _TS), ("body", _S),
    ),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
    "events": _schema(
        ("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S), ("value", _D),
        ("props", _S),
    ),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I), ("p_retailprice", _D),
    ),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S),
    ),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I), ("l_quantity", _D),
        ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S), ("l_linestatus", _S),
        ("l_shipdate", T.TimestampNTZType()),
    ),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D), ("c_mktsegment", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as an unbounded stream of the files that land in ``base_dir``.

    The stream picks up the table's own files only (``<name>.parquet``), so a landing
    folder can hold several tables. New files are read as they arrive.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if is_single_file(spark, path):
        # a single-file table: watch its folder for files of that name
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
    return reader.parquet(path)
