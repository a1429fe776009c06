"""buzzscope: Spark jobs for monitoring social posts and news feeds.

Collected tweets and daily RSS/Atom feed files are deduplicated, cleaned and
turned into frequency tables, user profiles, keyword searches and the ranked
tables behind tweet and feed reports.  Every job is a function from
DataFrames (or a data folder) to DataFrames, built from Spark's own
operators so that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
