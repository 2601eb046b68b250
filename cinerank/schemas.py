"""Declared schemas of the stored tables and of the nested list form."""

from pyspark.sql import types as T

L, S, D, B, I = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS = T.TimestampNTZType()

MOVIE_COLUMNS = ["mid", "name", "descri", "timelong", "issue", "shoot", "language", "genres",
                 "actors", "directors"]

MOVIES = T.StructType([T.StructField("mid", L)] + [T.StructField(c, S) for c in MOVIE_COLUMNS[1:]])
RATINGS = T.StructType([T.StructField("uid", L), T.StructField("mid", L), T.StructField("score", D),
                        T.StructField("timestamp", L)])
TAGS = T.StructType([T.StructField("uid", L), T.StructField("mid", L), T.StructField("tag", S),
                     T.StructField("timestamp", L)])
USERS = T.StructType([T.StructField("uid", L), T.StructField("username", S), T.StructField("first", B),
                      T.StructField("timestamp", L), T.StructField("prefgenres", T.ArrayType(S))])
FILE_LINES = T.StructType([T.StructField("line_id", L), T.StructField("file", S), T.StructField("line", S)])
APP_LOG = T.StructType([T.StructField("log_offset", L), T.StructField("logged_at", TS),
                        T.StructField("value", S)])
RATING_REQUESTS = T.StructType([T.StructField("request_id", L), T.StructField("username", S),
                                T.StructField("mid", L), T.StructField("ui_score", I),
                                T.StructField("requested_at", TS)])
ACCOUNT_CHANGES = T.StructType([T.StructField("change_id", L), T.StructField("username", S),
                                T.StructField("kind", S), T.StructField("genres", S),
                                T.StructField("changed_at", TS)])
SEARCH_REQUESTS = T.StructType([T.StructField("query_id", L), T.StructField("kind", S),
                                T.StructField("text", S), T.StructField("requested_at", TS)])
MOVIE_CHANGES = T.StructType([T.StructField("change_id", L), T.StructField("kind", S), T.StructField("mid", L),
                              T.StructField("uid", L), T.StructField("tag", S), T.StructField("changed_at", TS)])
# A ranked list stored as one nested value per key.
POSTINGS = T.StructType([T.StructField("field", S), T.StructField("term", S), T.StructField("mid", L),
                         T.StructField("tf", T.IntegerType()), T.StructField("dl", T.IntegerType())])
RECS = T.ArrayType(T.StructType([T.StructField("mid", L), T.StructField("score", D)]))
MOVIE_RECS = T.StructType([T.StructField("mid", L), T.StructField("recs", RECS)])

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "users": USERS,
    "file_lines": FILE_LINES,
    "app_log": APP_LOG,
    "rating_requests": RATING_REQUESTS,
    "account_changes": ACCOUNT_CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "movie_recs": MOVIE_RECS,
    "movie_changes": MOVIE_CHANGES,
}
