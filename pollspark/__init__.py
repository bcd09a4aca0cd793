"""Spark-native analytics for opinion polls and campaign policy costings.

The package turns raw poll deliveries (first-round scenarios and head-to-head
runoff questions), a policy-measure catalogue, public-finance indicators and a
change log into typed tables and the figures an elections desk publishes:
sample-weighted averages and trends, latest leaders, the chance of a top-two
finish, head-to-head winners and margins, and the midpoints of cost ranges.

Every operator is a function from DataFrame to DataFrame that works on all
contests and scenarios in one Spark job; ``pollspark.plans`` chains them into
jobs that read the source tables from a folder.
"""

from pollspark.session import build_session, shared_folder

__all__ = ["build_session", "shared_folder"]
