"""starmart: a Spark-native star-schema warehouse for a business-to-business shop.

The library turns the shop's operational tables (companies, customers, products,
orders, order items, campaigns, web hits), its raw access logs, lead sheets and
job logs into a star schema, checks the data against its declared constraints,
publishes refreshes all or nothing, and reports on sales, devices and products.

Every operator is a plain function over Spark DataFrames:

* ``starmart.sources``   - table readers, text-file parsers and sinks
* ``starmart.functions`` - column expressions (device classes, IPv4 numbers, money)
* ``starmart.operators`` - keys, dimensions, facts, range lookups, checks, merges
* ``starmart.plans``     - reports and the refresh job built from the operators
* ``starmart.streaming`` - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
