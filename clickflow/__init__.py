"""clickflow: click prediction for ad impression logs on Spark.

The library is a set of functions over DataFrames. The caller owns the
SparkSession and the paths; every job reads its input tables, cleans them
with native column expressions, and runs its aggregations, joins and model
fits as Spark jobs.

Sub-packages:

* ``functions``  column expressions (cleaning rules, hashing, time helpers)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, weights,
  vocabularies, split, features, joins, sketches, deduplication)
* ``sources``    readers and writers (tables, JSON lines, CSV export, model store)
* ``plans``      end-to-end batch jobs and reports (train, predict, evaluation,
  data-quality reports, tuning)
* ``streaming``  Structured Streaming jobs over landed JSON-lines files
"""

from clickflow import preset

__all__ = ["preset"]
