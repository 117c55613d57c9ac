"""reelkit: turn short-video feed and activity data into ranked suggestions with Spark.

The package is a set of DataFrame-to-DataFrame operators (``reelkit.operators``),
column expressions (``reelkit.functions``), readers and writers
(``reelkit.sources``), Structured Streaming jobs (``reelkit.streaming``) and
named jobs over a folder of input tables (``reelkit.plans``).
"""

__version__ = "0.1.0"
