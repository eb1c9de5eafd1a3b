"""Invoice analytics on Spark.

Turns scanned invoices and model output into structured invoices, cleans and
loads them into a vendor / customer / invoice / line-item warehouse, audits the
stated totals for billing errors and their cost, trains and evaluates a
classifier that flags under-billed invoices, and answers file-name lookups in
bulk.  Every step is a DataFrame (or Column) transformation so that Catalyst
plans it and Spark runs it across the cluster.

Layout:

* ``functions``  Column -> Column scalar rules (money, dates, text, JSON, names).
* ``sources``    readers and writers (Parquet tables, JSON, CSV, warehouse,
  model bundle, reports).
* ``operators``  DataFrame -> DataFrame steps (ranking, sampling, extraction,
  flattening, cleaning, warehouse, audit, features, model, metrics, lookup).
* ``plans``      end-to-end jobs over a folder of tables.
* ``streaming``  Structured Streaming versions of ingest, extraction status and
  lookup.
"""

__version__ = "0.1.0"
