"""storepulse: commerce analytics and audited webhook ingestion on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` functions over the tables of a
web shop (customers, products, orders, order lines, stock, feedback, competitor
prices) and over the audit log of its two webhook flows, plus batch and
Structured Streaming jobs that authorize, validate, clean and store captured
webhook requests.

Layout:

* ``storepulse.schemas``    - table schemas, domains, keys and limits as plain data
* ``storepulse.sources``    - reading tables and captured requests, writing results
* ``storepulse.functions``  - reusable column expressions (rounding, coercion, trims)
* ``storepulse.operators``  - the reports, checks, table changes and ingestion steps
* ``storepulse.plans``      - end-to-end jobs of ``(spark, root)`` over stored tables
* ``storepulse.streaming``  - long-running Structured Streaming jobs
"""

__version__ = "0.1.0"
