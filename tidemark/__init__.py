"""tidemark: message-stream data-lake jobs on Apache Spark.

The library turns a captured message topic into well-kept lake tables and
reports on them.  Everything is expressed with the public DataFrame, SQL and
Structured Streaming APIs:

* ``functions``  column expressions: strict JSON decoding, event time,
  partition transforms, JSON encoding.
* ``sources``    readers and writers for topics, landed text and tables.
* ``operators``  DataFrame-to-DataFrame building blocks: change resolution,
  history, evolution, spec reconciliation, storage reports, offsets.
* ``streaming``  long-running ingest, relay and windowed-count jobs.
* ``plans``      ready-made jobs over a folder of input tables.
"""

__version__ = "0.1.0"
