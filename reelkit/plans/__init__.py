"""Named jobs over a folder of input tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns its result lazily (jobs that must write
tables do so below the session's shared checkpoint folder). Modules keep the
DuckDB reference SQL of a job beside it as a ``*_SQL`` constant where the
result can be stated in SQL; the tests compare the two.
"""
