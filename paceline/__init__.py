"""paceline: turn landed workout-API responses into incrementally synced tables with Spark.

The library reads raw JSON responses that a downloader landed (listing pages,
activity documents, effort documents), validates and flattens them with
built-in Spark SQL functions, works out which keys are not stored yet with
anti joins, shares a request budget between dependent stages, and appends the
results to four stored tables with audit stamps.

Subpackages:

* ``functions`` - column expressions (timestamp parsing, stored keys, URLs).
* ``sources``   - reading landed responses and reading/writing stored tables.
* ``operators`` - DataFrame -> DataFrame building blocks (validation,
  flattening, set operations, budgets, skew-safe numbering).
* ``plans``     - the sync jobs and the reports built from the operators.
* ``streaming`` - the same jobs driven by Structured Streaming.
"""

__version__ = "0.1.0"
