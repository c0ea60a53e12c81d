"""Entry points for all jobs and reports. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` contains the input tables. Jobs write to a temporary lake under the session's checkpoint
directory; to persist a job's outputs, call it from ``shelfline.plans`` with your own lake. Each
``*_sql`` module provides the equivalent DuckDB SQL for its sibling module, for use in tests.
"""
