"""matchmart: a Spark-native star-schema warehouse for club football feeds.

Three raw feeds (one club's view of a match, player appearances, goalkeeper
appearances) arrive late, repeated and corrected. The library reduces them to
their current state, builds match, player, goalkeeper and calendar dimensions
with their fact tables, checks data quality and produces season reports. Every
step is a DataFrame transformation that Catalyst plans and Spark distributes.

Subpackages:

* ``functions`` - column expressions (dates, names, results).
* ``sources``   - feed readers, CSV, JDBC and Parquet table connectors.
* ``operators`` - reusable relational building blocks (current rows, keys,
  runs, quality checks, history).
* ``plans``     - the warehouse builders, reports, audits and jobs.
* ``streaming`` - Structured Streaming versions of the upsert jobs.
"""

__version__ = "0.1.0"
