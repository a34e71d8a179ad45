"""Weather jobs over a service's log of places, requested names and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text as tx
from ..sources import nested
from ..sources.tables import read_table


def weather_for_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations of the first place that bears each requested name.

    One row per requested name (as typed) and observation: requested, place_id, name,
    entry_id, observed_at, code, temperature, text, unit. Redelivered responses count once.
    """
    log = tx.distinct_by(read_table(spark, base_dir, "weather_log"), ["kind", "entry_id"])
    places = log.where("kind = 'place'").select(F.col("entry_id").alias("place_id"), "name")
    names = log.where("kind = 'request' AND name IS NOT NULL").select("name")
    responses = log.where("kind = 'response'").withColumnRenamed("logged_at", "observed_at")
    observations = nested.flatten_observations(responses, "body", ("place_id", "entry_id", "observed_at")).drop("event_id")
    return nested.observations_for(observations, places, names)


WEATHER_FOR_PLACES_SQL = """
WITH l AS (SELECT DISTINCT ON (kind, entry_id) * FROM weather_log),
p AS (SELECT lower(trim(name)) AS k, min(entry_id) AS place_id, arg_min(name, entry_id) AS name
      FROM l WHERE kind = 'place' AND name IS NOT NULL GROUP BY 1),
q AS (SELECT DISTINCT name AS requested FROM l WHERE kind = 'request' AND name IS NOT NULL),
r AS (SELECT place_id, entry_id, logged_at AS observed_at, CASE WHEN json_valid(body) THEN body END AS b FROM l WHERE kind = 'response'),
o AS (SELECT *, b -> '$.query.results.channel' AS c FROM r WHERE CAST(b ->> '$.query.count' AS BIGINT) >= 1)
SELECT requested, p.place_id, p.name, entry_id, observed_at, TRY_CAST(c ->> '$.item.condition.code' AS INTEGER) AS code,
       TRY_CAST(c ->> '$.item.condition.temp' AS DOUBLE) AS temperature, c ->> '$.item.condition.text' AS text,
       c ->> '$.units.temperature' AS unit
FROM q JOIN p ON p.k = lower(trim(requested)) JOIN o ON o.place_id = p.place_id
"""
