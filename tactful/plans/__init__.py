"""Ready-made jobs: each is ``job(spark, root) -> DataFrame`` over the tables in ``root``.

Most jobs come with a DuckDB statement (a module constant named after the job,
upper-cased, with ``_SQL``) that states the same result over views named like
the tables; the tests compare the two.
"""
