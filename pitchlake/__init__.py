"""pitchlake: a Spark-native football data warehouse.

Raw API answers about matches, league tables and player statistics land as
partitioned JSON; pitchlake stages them, builds a star schema of dimensions and
facts with surrogate keys, keeps it fresh with incremental merges and history,
checks its quality, and runs team and player analyses on top, all as Spark
DataFrame jobs.
"""

__version__ = "0.1.0"
