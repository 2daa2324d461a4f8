"""DataFrame -> DataFrame building blocks of the collection, load, cleanup and reports."""
