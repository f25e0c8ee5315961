"""Merge two cutting-tool vendors' catalogs into one typed table, with Spark.

Vendor A ("package") delivers assortment XML, a class hierarchy XML, one
ISO 10303-21 ("P21") text file per product and JPG pictures.  Vendor B
("library") delivers multi-line JSON tool libraries and PNG pictures of tool
types.  The package reads those deliveries, links them with joins that scale,
conforms both feeds to one thirteen-column ``tools`` table and offers reports,
searches, data-quality checks, incremental refreshes and streaming ingestion
on top of it.

Sub-packages:

* ``sources``   - readers for raw deliveries and for landed tables
* ``sinks``     - Parquet and CSV writers with exact round trips
* ``functions`` - column expressions (P21 extraction, names, units, JSON, time)
* ``operators`` - DataFrame -> DataFrame building blocks (joins, reports, ...)
* ``plans``     - assembled jobs: the feeds, the tools table, the end-to-end run
* ``streaming`` - Structured Streaming ingestion with checkpointed progress
"""

__all__ = ["schemas"]
