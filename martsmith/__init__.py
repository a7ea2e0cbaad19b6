"""martsmith: a Spark-native retail sales warehouse.

The library cleans raw invoice lines and weekly store sales, stages them with exact
types and content-derived ids, models them as a star schema that keeps each source's
lineage, publishes reporting marts, KPIs and report measures, checks data quality,
and trains and scores weekly sales forecasters with Spark MLlib.

Every transformation is a ``DataFrame -> DataFrame`` function; only the jobs in
``martsmith.plans.pipeline`` and the model fitting/storage code run actions.
"""

__version__ = "0.1.0"
