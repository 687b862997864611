"""Batch jobs, grouped by subject area.

Each package contains the jobs, which take their inputs and targets as arguments, and a ``queries`` module
that runs them against a data directory as ``query(spark, data)``. Queries write only to a scratch warehouse,
never to the data directory. A ``.sql`` file named after a query defines its expected result for the tests.
"""
