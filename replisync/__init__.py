"""replisync: table replication and reconciliation on Apache Spark.

The library copies lake tables, JDBC tables and landing CSV files to a replica
location (a full load first, keyed upserts afterwards), compacts tables, and
reconciles every replica with its source by row count and full-row multiset
comparison.  It also analyses the operational data around replication: the
request queue, the run log and the storage listing of the lake.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is distributed over the cluster; results are returned as DataFrames.
"""

__version__ = "0.1.0"
