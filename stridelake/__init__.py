"""Population-scale training and recovery analytics on Spark.

The package turns landed wearable exports (per-record run recordings and the
vendor's nested daily documents) into typed silver tables and answers the
coaching questions a runner asks of them -- heart-rate zones, running form,
training load, readiness, hydration, weight, strength, shoes and race outlook --
for every athlete at once.

Layout:

* ``functions``  -- column expressions shared by the operators (rounding,
  clock and pace text, zone edges, bands, dates from file names).
* ``sources``    -- declared schemas, readers for the landed tables, the
  "current version of a document" rule and the silver store layout.
* ``operators``  -- pure ``DataFrame -> DataFrame`` transformations.
* ``plans``      -- jobs that read landed tables from a folder and compose
  operators into the published queries.
* ``streaming``  -- Structured Streaming jobs that keep silver current.
"""

__version__ = "0.1.0"
