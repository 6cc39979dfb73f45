"""seasonscope: panel analytics for per-season player statistics on Spark.

A panel has one row per entity and period (here: player and league season).
The library cleans raw season files and typed feeds, scores every player
season against its league season, summarises scores by age and experience,
compares careers, and forecasts the next season.  Every operator is a function
from DataFrame to DataFrame built on Spark SQL expressions, so Catalyst plans
the whole job.
"""

__version__ = "0.1.0"
