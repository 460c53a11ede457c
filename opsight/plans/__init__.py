"""Named jobs over a lake folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet dataset per table (see
``opsight.sources.tables``). Jobs are lazy: nothing runs until the caller acts
on the returned DataFrame.
"""
