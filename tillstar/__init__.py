"""tillstar: a retail invoice warehouse on Apache Spark.

Raw till exports go through cleaning, content fingerprinting,
de-duplication and an idempotent upsert into a versioned transaction
ledger. From the ledger the package builds a star schema (customer,
product, date and time dimensions around a sales fact), runs the
data-quality suite on it, and answers the dashboard's questions.

Layout:

* ``functions``  Column builders (text canonicalisation, hashes, calendar parts).
* ``operators``  DataFrame -> DataFrame steps (cleaning, dedup, numbering,
  lookups, metrics, quality checks).
* ``sources``    Readers for landed files: ZIP archives of workbooks, CSV
  drops, and a JDBC publisher.
* ``plans``      The jobs: ingest into the ledger, star build, dashboards,
  quality suite, landing ingest, warehouse publication.
* ``streaming``  Incremental ingest of a landing folder with Structured
  Streaming.
"""

__version__ = "0.1.0"
