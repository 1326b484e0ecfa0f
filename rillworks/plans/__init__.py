"""Jobs and reports, organised by domain.

Each module contains DataFrame transforms, the streaming jobs built from them, and one
``(spark, data_dir)`` entry point per query that runs it on the recorded tables in that directory.
The sibling ``sql`` module defines equivalent DuckDB queries, which the tests use as a reference.
"""
