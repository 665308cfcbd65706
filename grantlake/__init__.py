"""grantlake: patent-record analytics on Spark.

Raw patent, abstract, inventor, assignee and location feeds are conformed,
deduplicated in source order and linked into a patent x inventor x company
bridge; rankings, trends, distributions, audits and reports are computed from
them with DataFrame and Spark SQL operations that scale across a cluster.
"""

__version__ = "0.1.0"
