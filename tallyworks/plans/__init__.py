"""Business logic, with one package per domain.

In each package, ``jobs`` contains the entry points that write output, ``queries`` contains
functions that take a SparkSession and a table directory, and ``sql`` contains independent reference
queries for the tests. The other modules contain DataFrame transformations.
"""
