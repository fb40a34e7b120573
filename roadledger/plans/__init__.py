"""Batch jobs, with one package per subject area.

Each package contains DataFrame transformations and jobs parameterized by path and time. Its ``queries`` module
exposes them as ``query(spark, source)`` using the values in ``defaults``, and directs any job output to a
scratch location.
"""
