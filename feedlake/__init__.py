"""feedlake: curate high-volume price update feeds with Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), table and topic readers and writers
(``sources``), batch jobs composed from them (``plans``) and Structured
Streaming jobs (``streaming``).  Every operator is declarative so that
Catalyst can prune columns, push filters into the Parquet scan and pick the
physical strategy.
"""

from feedlake.contract import ENVELOPE_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA

__all__ = ["ENVELOPE_SCHEMA", "RECORD_COLUMNS", "RECORD_SCHEMA"]
