"""Whole jobs. Each public function takes (spark, root), where ``root`` holds the
input tables as ``<name>.parquet``, runs one named job and returns its result
as a DataFrame. Jobs that must leave files behind write them under a fresh
folder in the shared work folder (spark.checkpoint.dir)."""
