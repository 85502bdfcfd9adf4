"""nestlake: a Spark-native data lake for nested REST documents.

The library turns a fetch log of JSON documents about a catalogue of game
creatures into raw nested Parquet tables, flattens them into deduplicated
relational staging tables, and answers analytical questions over them.
Every job is a Spark DataFrame plan: Catalyst prunes and pushes down, the
shuffles are the ones the questions need, and nothing is gathered on the
Spark driver.

Layout:

* ``functions``  column expressions (link ids, unit scaling, load stamps)
* ``sources``    the fetch log, landing, raw ingest, table I/O
* ``operators``  reusable DataFrame operators (unnesting, versions,
                 ranking, graph traversal, sketches)
* ``plans``      the staging tables and the analytical jobs built on them
* ``streaming``  Structured Streaming jobs over the fetch log
"""

__version__ = "0.1.0"
