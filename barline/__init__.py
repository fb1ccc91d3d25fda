"""barline: daily futures price bars as Spark jobs.

The library normalises vendor bar deliveries, replaces symbol/date windows of a raw bar
table idempotently, audits scopes against declarative data-quality rules, publishes only
scopes that pass, and builds the staging view, 20-row Bollinger metrics and the daily
snapshot mart. Every operator is a DataFrame transformation; I/O lives in ``sources``.

Subpackages:

- ``functions``: column expressions (date parsing, price coercion, payload JSON, returns).
- ``operators``: DataFrame -> DataFrame building blocks (scope, normalise, quality rules,
  indicators, models, delivery replay, reports, calendars, synthetic bars).
- ``sources``: table readers, the month-partitioned bar store and table creation.
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: Structured Streaming ingestion of landed deliveries.
"""

__version__ = "0.1.0"
