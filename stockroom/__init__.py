"""Inventory and order analytics on Spark.

The shop is held twice: as six normalized tables (accounts, categories,
products, orders, order lines and a signed stock ledger) and as document
collections with nested order lines.  Every job in this package is a
DataFrame plan: loads apply declared schemas, checks find rule violations,
changes rewrite whole tables set-wise, and reports join and aggregate.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
