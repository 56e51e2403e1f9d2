"""Jobs and reports exposed as functions that take ``(spark, source_dir)`` and return a DataFrame.

Each query reads the source files and builds only the layers it needs. All writes go to a new scratch
location, so a query never modifies a lakehouse managed by ``plans`` and ``streaming``.

The ``*_sql`` modules hold reference implementations in plain DuckDB SQL; the tests compare the results.
"""
