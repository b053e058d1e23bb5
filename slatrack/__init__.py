"""Shipment SLA analytics on Spark.

Clean order-tracking rows landed from spreadsheets, derive dispatch and
delivery lead times (calendar or holiday-aware business days), compare them
with per-city service levels, and report compliance, money and root-cause
indicators, alerts and report tables. Every operator is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
