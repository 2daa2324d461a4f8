"""blotter: incident-log analytics on Spark.

A campus safety office publishes a daily incident log as HTML listing pages.
This package turns archived pages or exported record batches into a small
warehouse (campuses, incidents, offense types and their links), keeps that
warehouse clean, and reports on it -- every step a DataFrame job that scales
with the archive.

Layout:
  functions/  column expressions shared by every job (text, times, codes)
  sources/    readers and writers: warehouse tables, records, pages, CSV/JSON
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs of (spark, root) -> DataFrame, one per named query
  streaming/  Structured Streaming versions of the collection and load
"""

__version__ = "0.1.0"
