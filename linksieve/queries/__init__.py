"""Predefined queries over the standard tables, each a function of ``(spark, data_dir)``.

Queries that write data use a new scratch folder. Resumable queries also accept a ``folder``
argument and resume from where the last call with that folder stopped.

The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""
