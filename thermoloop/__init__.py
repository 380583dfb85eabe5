"""Heating-control analytics on Spark.

Scores heating runs from their hour of sensor readings, keeps the scoring
queue, clusters runs by temperature conditions, publishes versioned plan
catalogs and ingests outside temperatures, all as DataFrame jobs that handle
every run of every device in one plan.
"""

__all__ = ["schemas"]
