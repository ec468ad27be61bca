"""encore: a PySpark star-schema engine for music-streaming activity logs.

Raw app activity logs and a song catalog are staged into typed tables, turned
into a star schema (one ``songplays`` fact and the ``users``, ``songs``,
``artists`` and ``time`` dimensions) and queried for listening analytics.
Every job is a DataFrame plan that Spark optimizes and distributes; no data
passes through the Spark driver.

Subpackages:

* ``encore.functions``  column expressions: calendar fields, text rules, ids
* ``encore.sources``    table readers, JSON loaders, the table catalog
* ``encore.operators``  reusable DataFrame -> DataFrame operators
* ``encore.plans``      named jobs over the raw tables
* ``encore.streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
