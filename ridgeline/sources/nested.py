"""Nested service responses (JSON and XML text) parsed with explicit schemas and flattened.

Every parser is a native expression over a text column, so responses are parsed in
the tasks that read them. Numbers that services send as strings are read as strings
and converted with ``try_cast``, so a malformed number becomes null, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L = T.StringType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEDIA_RESPONSE = _struct(("data", T.ArrayType(_struct(
    ("id", _S),
    ("user", _struct(("username", _S))),
    ("caption", _struct(("text", _S))),
    ("tags", T.ArrayType(_S)),
    ("images", _struct(("standard_resolution", _struct(("url", _S))))),
    ("created_time", _S),
))))

WEATHER_RESPONSE = _struct(
    ("query", _struct(
        ("count", _L),
        ("results", _struct(("channel", _struct(
            ("units", _struct(("temperature", _S))),
            ("item", _struct(("condition", _struct(("code", _S), ("temp", _S), ("text", _S))))),
        )))),
    )),
    ("event_id", _L),
)


def flatten_media_posts(responses: DataFrame, json_col: str = "json") -> DataFrame:
    """One row per post of each media response: media_id, username, caption, tag, link, created_at."""
    parsed = responses.select(F.from_json(json_col, MEDIA_RESPONSE).alias("r"))
    posts = parsed.select(F.explode("r.data").alias("p"))
    return posts.select(
        F.col("p.id").try_cast("bigint").alias("media_id"),
        F.col("p.user.username").alias("username"),
        F.col("p.caption.text").alias("caption"),
        F.get(F.col("p.tags"), 0).alias("tag"),
        F.col("p.images.standard_resolution.url").alias("link"),
        F.timestamp_seconds(F.col("p.created_time").try_cast("bigint")).alias("created_at"),
    )


def flatten_observations(responses: DataFrame, json_col: str = "json", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per weather response with a result: the columns to ``keep``, event_id, code, temperature, text, unit."""
    r = responses.select(*keep, F.from_json(json_col, WEATHER_RESPONSE).alias("r")).where(F.col("r.query.count") >= 1)
    cond = "r.query.results.channel.item.condition"
    return r.select(
        *keep,
        F.col("r.event_id").alias("event_id"),
        F.col(f"{cond}.code").try_cast("int").alias("code"),
        F.col(f"{cond}.temp").try_cast("double").alias("temperature"),
        F.col(f"{cond}.text").alias("text"),
        F.col("r.query.results.channel.units.temperature").alias("unit"),
    )


def observations_for(observations: DataFrame, places: DataFrame, names: DataFrame) -> DataFrame:
    """Observations of the first place (smallest place_id) whose name equals each requested name.

    ``places`` has place_id and name, ``names`` a column name; names are compared
    case-insensitively after trimming. Output: requested, place_id, name and the
    observation columns.
    """
    req = names.select(F.col("name").alias("requested"), F.lower(F.trim("name")).alias("_k")).distinct()
    first = places.select("place_id", "name", F.lower(F.trim("name")).alias("_k")).groupBy("_k").agg(
        F.min_by(F.struct("place_id", "name"), "place_id").alias("p")
    )
    chosen = req.join(first, "_k").select("requested", "p.place_id", "p.name")
    seen = [c for c in observations.columns if c != "place_id"]
    return chosen.join(observations, "place_id").select("requested", "place_id", "name", *seen)


def xml_values(responses: DataFrame, id_col: str, xml_col: str, element: str, status_path: str = "/results/status",
               ok: str = "OK") -> DataFrame:
    """id, pos, value: the text of every ``element`` element, in document order, of responses whose status is ``ok``."""
    good = responses.where(F.expr(f"xpath_string({xml_col}, '{status_path}')") == ok)
    return good.select(
        id_col, F.posexplode(F.expr(f"xpath({xml_col}, '//{element}/text()')")).alias("pos", "value")
    ).select(id_col, F.col("pos").cast("int").alias("pos"), "value")
