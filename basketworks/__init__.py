"""Retail order analytics on Spark.

Turns a cosmetics shop's raw order exports into clean bronze, silver and gold
tables, profiles their quality, and reports which products are bought together.
Every operator is a DataFrame function; only the loads in ``plans`` write data.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
