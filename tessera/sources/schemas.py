"""Explicit schemas of the project tables.

Reading with a fixed schema avoids a schema-inference pass over the data and
fails fast when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("fl_date", T.DateType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_num", T.IntegerType()),
    T.StructField("tail_num", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dest_city", T.StringType()),
    T.StructField("crs_dep_time", T.IntegerType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("taxi_out", T.DoubleType()),
    T.StructField("taxi_in", T.DoubleType()),
    T.StructField("crs_arr_time", T.IntegerType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("cancelled", T.IntegerType()),
    T.StructField("cancellation_code", T.StringType()),
    T.StructField("diverted", T.IntegerType()),
    T.StructField("crs_elapsed_time", T.DoubleType()),
    T.StructField("actual_elapsed_time", T.DoubleType()),
    T.StructField("air_time", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("carrier_delay", T.StringType()),
    T.StructField("weather_delay", T.StringType()),
    T.StructField("nas_delay", T.StringType()),
    T.StructField("security_delay", T.StringType()),
    T.StructField("late_aircraft_delay", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

AIRPORTS = T.StructType([
    T.StructField("iata", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("opened_year", T.LongType()),
])

REVIEWS = T.StructType([
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("review_text", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unix_review_time", T.LongType()),
    T.StructField("review_time", T.StringType()),
])

REVIEW_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("msg_timestamp", T.TimestampType()),
])

FILMS = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("imdb_votes", T.IntegerType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("genres", T.StringType()),
    T.StructField("cast_ids", T.StringType()),
    T.StructField("cast_names", T.StringType()),
    T.StructField("director_ids", T.StringType()),
    T.StructField("director_names", T.StringType()),
    T.StructField("writer_ids", T.StringType()),
    T.StructField("writer_names", T.StringType()),
])

TWEETS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("occurrences", T.IntegerType()),
    T.StructField("negative", T.IntegerType()),
    T.StructField("neutral", T.IntegerType()),
    T.StructField("positive", T.IntegerType()),
])

CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("case_name", T.StringType()),
    T.StructField("judge_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("millions_diverted", T.DecimalType(12, 0)),
    T.StructField("discovered_by", T.IntegerType()),
    T.StructField("discovered_on", T.DateType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("scopes", T.ArrayType(T.StringType())),
])

SUSPECTS = T.StructType([
    T.StructField("dni", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("surname1", T.StringType()),
    T.StructField("surname2", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("wealth", T.DecimalType(12, 0)),
])

CASE_LINKS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("dni", T.StringType()),
])

AFFILIATIONS = T.StructType([
    T.StructField("dni", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("political_role", T.StringType()),
])

KINSHIPS = T.StructType([
    T.StructField("dni", T.StringType()),
    T.StructField("kinship", T.StringType()),
    T.StructField("relative_dni", T.StringType()),
])

CASE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("millions_added", T.DecimalType(12, 0)),
    T.StructField("changed_by", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

BY_NAME = {
    "flights": FLIGHTS,
    "airports": AIRPORTS,
    "reviews": REVIEWS,
    "review_messages": REVIEW_MESSAGES,
    "films": FILMS,
    "tweets": TWEETS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "cases": CASES,
    "suspects": SUSPECTS,
    "case_links": CASE_LINKS,
    "affiliations": AFFILIATIONS,
    "kinships": KINSHIPS,
    "case_changes": CASE_CHANGES,
    "events": EVENTS,
}
