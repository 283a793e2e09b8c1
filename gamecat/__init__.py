"""gamecat: Spark-native analytics for a video-game store catalogue.

The catalogue arrives as raw text listings (one row per captured CSV line).
Every job here is a composition of DataFrame operations:

* ``sources``   reading raw listing tables, stopword lists, tracked terms, CSV.
* ``functions`` column expressions: number parsing, platform labels, tokens.
* ``operators`` reusable DataFrame -> DataFrame steps: ingest, ranking,
  de-duplication, connected components, set-similarity joins, sketches.
* ``plans``     the named reports and jobs built from the operators.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
