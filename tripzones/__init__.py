"""tripzones: trip-record analytics on Spark.

Loads, profiles and cleans origin-to-destination trip tables, discovers pickup
and drop-off zones by weighted k-means over 0.001-degree cells, names the zones
from a gazetteer table, and reports demand, travel time and cost by route,
hour, weekday and date.  Every operator is a function from DataFrames to
DataFrames built on Spark SQL; only fitting, writing and the job-level
plans in :mod:`tripzones.plans` run Spark jobs eagerly.
"""

__version__ = "0.1.0"
