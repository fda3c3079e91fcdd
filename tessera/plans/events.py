"""Event jobs: typed columns parsed from the JSON property text of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load

# Fixed schema of the ``props`` JSON text.
PROPS_SCHEMA = "k bigint"


def parse_props(events: DataFrame, schema: str = PROPS_SCHEMA) -> DataFrame:
    """``events`` with ``props`` parsed by ``schema`` into one typed column per field.

    Malformed text, a missing field or a value that is not a 64-bit integer gives
    null in that field; every input row is kept.  The text is read as the only element
    of an array, since the parser ignores what follows a complete value.
    """
    one = F.concat(F.lit("["), "props", F.lit("]"))
    read = F.from_json(one, f"array<struct<{schema.replace(' ', ':', 1)}>>", {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(read) == 1, read[0]).alias("_p")
    fields = [f.strip().split()[0] for f in schema.split(",")]
    return events.select("*", parsed).select(*events.columns, *[F.col(f"_p.{f}").alias(f) for f in fields])


def event_props_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each event id with the integer property ``k`` read from its JSON text."""
    return parse_props(load(spark, folder, "events").select("event_id", "props")).select("event_id", "k")


EVENT_PROPS_PARSE_SQL = """
SELECT event_id,
  CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""
