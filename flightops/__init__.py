"""flightops: airline operations analytics on Apache Spark.

The library models an airline's operational database (airports, aircraft,
bookings, tickets, flights, crews, employees and aircraft maintenance) and
rebuilds its reports, integrity rules, write paths and column encryption as
Spark DataFrame, Spark SQL and Structured Streaming jobs.

Layout:

* ``flightops.sources``   reading raw extracts with declared schemas, layouts
  for time-range and per-flight access, publishing tables.
* ``flightops.functions`` column expressions shared by the jobs: code
  normalisation, geodesic distance, boundary-counting date differences,
  money division, AES encryption.
* ``flightops.operators`` DataFrame-to-DataFrame jobs, one per report or rule.
* ``flightops.plans``     runnable jobs of ``(spark, path, **params)`` that
  read the tables under ``path`` and call the operators.
* ``flightops.streaming`` Structured Streaming jobs.
"""

__version__ = "0.1.0"
