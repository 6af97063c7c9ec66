"""Declared schemas of the six raw sources, in file column order.

Columns bind by position, so the order here is the order of the fields in
each file. ``userElicitRatin`` keeps the source's own spelling.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("tstamp", T.TimestampType()),
])

BELIEFS = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("isSeen", T.LongType()),
    T.StructField("watchDate", T.StringType()),
    T.StructField("userElicitRatin", T.DoubleType()),
    T.StructField("userPredictRating", T.DoubleType()),
    T.StructField("userCertainty", T.LongType()),
    T.StructField("tstamp", T.TimestampType()),
    T.StructField("month_idx", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("systemPredictRating", T.DoubleType()),
])

ELICITATION = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("month_idx", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("tstamp", T.TimestampType()),
])

# The timestamp is the second column of this file.
RECOMMENDATIONS = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("tstamp", T.TimestampType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("predictedRating", T.DoubleType()),
])

# Source name -> declared schema.
SOURCE_SCHEMAS = {
    "movies": MOVIES,
    "rating_history": RATINGS,
    "additional_ratings": RATINGS,
    "beliefs": BELIEFS,
    "elicitation_set": ELICITATION,
    "recommendations": RECOMMENDATIONS,
}
