"""Fleet and delivery analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources`` readers and
writers, ``plans`` the batch jobs and ``streaming`` the telemetry streaming jobs.
"""

__version__ = "0.1.0"
