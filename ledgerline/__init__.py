"""Operational analytics on Spark.

ERP and CRM integration with revenue reconciliation, constraint checks with row
quarantine and repair, governed metrics, plant KPIs, text search and reports,
batch classification with model and agent evaluation, and telemetry analytics,
all written as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
