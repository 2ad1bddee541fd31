"""Spark jobs for an online seller's back office: profit, claims, shop rankings and workforce."""

__version__ = "0.1.0"
