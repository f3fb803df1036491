"""storepulse: retail sales analytics on Apache Spark.

Loads store, weekly-conditions and department-sales data, checks and
versions the feeds, builds the wide retail table, produces the grouped sales
reports, and computes recency, frequency and monetary value (RFM) for any
entity, in batch and streaming form. Every transformation is a lazy
DataFrame function built from Spark's own operators.
"""

__version__ = "0.1.0"
