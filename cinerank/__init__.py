"""cinerank: a movie-recommendation analytics engine on Spark DataFrames.

The library turns a movie catalogue, a rating store, tags, registered users, raw
delimited files and an application log into popularity statistics, genre rankings,
matrix-factorization and content-based recommendations, full-text search results,
real-time recommendation lists and blended feeds.

Layout:

* ``sources``   -- typed table scans, raw-file loaders with quarantine, JSON exchange.
* ``functions`` -- column expressions (parsing, trimming, hashing, time, vectors).
* ``operators`` -- DataFrame -> DataFrame operators (statistics, ranking, similarity,
  search, maintenance, blending, real-time scoring).
* ``plans``     -- end-to-end jobs over a table folder, each a function of
  ``(spark, root)`` returning a DataFrame, plus writers for the stored outputs.
* ``streaming`` -- Structured Streaming jobs over the application log.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
