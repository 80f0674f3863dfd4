"""wayfarer: road-checkpoint, web-beacon and small-feed analytics as Spark DataFrame jobs.

Operators take and return DataFrames (``wayfarer.operators``), column helpers build
native Spark expressions (``wayfarer.functions``), ``wayfarer.sources`` reads and writes
tables, ``wayfarer.plans`` wires tables to operators as runnable jobs, and
``wayfarer.streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
