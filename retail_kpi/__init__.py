"""Retail order analytics on Apache Spark.

Reads raw order lines, cleans them into the ``fact_sales`` table, and
computes business KPIs, breakdowns, customer analytics, data-quality
audits, approximate summaries, models and streaming views, all as Spark
DataFrame plans.
"""

__version__ = "0.1.0"
