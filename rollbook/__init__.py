"""Account and activity analytics for shared teaching databases, on Apache Spark.

``rollbook.reports`` runs analytical queries, ``rollbook.jobs`` updates tables in batches and
``rollbook.streaming`` updates tables incrementally as files arrive. Each entry point takes a
Spark session and a warehouse directory and returns a DataFrame.
"""

__version__ = "0.1.0"
