"""Advertising billing extracts to report-ready revenue tables, on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (reading and
typing extracts), ``operators`` (roll-ups, lookups, tagging, conflicts),
``plans`` (partner report jobs and analyses), ``sinks`` (layouts and
publishing), ``streaming`` (incremental conflict tracking).
"""
