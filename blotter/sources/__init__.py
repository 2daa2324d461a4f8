"""Readers and writers: warehouse tables, record batches, listing pages, CSV and JSON."""
