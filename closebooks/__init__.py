"""Period-close extracts on Spark.

From ledger, journal and subledger tables this package computes general-ledger
balances and journal lines, payables, receivables and fixed-asset balances and
exchange-rate snapshots, reports each amount in global, local and transaction
currency, and delivers the results as delimited files or JSON payloads.

Layout of the package:

* ``sources``   -- declared schemas, table loading, saved extract configurations
* ``functions`` -- column expressions (predicates, text cleaning, masks)
* ``operators`` -- reusable relational steps (scope, calendars, rates, lookups,
  data-quality checks)
* ``plans``     -- the extracts and reconciliations, DataFrame in, DataFrame out
* ``sinks``     -- rendering, files, payloads, outbox and manifests
* ``streaming`` -- incremental and Structured Streaming variants
* ``jobs``      -- ready-to-run jobs taking ``(spark, tables_location)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
