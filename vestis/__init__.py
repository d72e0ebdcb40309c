"""vestis: a Spark-native retail warehouse and analytics library.

Raw extracts of an online clothing shop (customers, products, orders, order
lines, stock, campaigns, channels) are typed and validated into staging,
shaped into a star schema with campaign attribution, audited, profiled and
analysed (sales, inventory, hypothesis tests, RFM segmentation, churn).

Sub-packages:

- ``functions``: column expressions (text cleaning, parsing, validation rules,
  distribution tails) that stay inside Spark's generated code.
- ``sources``: reading source tables, raw ingest, incremental loads, the
  layered table store and its catalogue.
- ``operators``: DataFrame-to-DataFrame building blocks (dense keys, staging,
  dimensions, facts, the demand mart).
- ``plans``: the reports, audits, profiles, statistics and models, plus the
  ``jobs`` module of ready-to-run jobs taking ``(spark, source_dir)``.
- ``streaming``: Structured Streaming staging of landing order lines.
"""

__version__ = "0.1.0"
