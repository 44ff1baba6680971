"""samplestream: water-quality sample measurements as Spark DataFrame jobs.

Raw readings are cleaned, geolocated and checked against regulatory limits,
a target substance (biochemical oxygen demand, ``BOD ATU``) is predicted with
an online model or a random forest, results are merged into a keyed
measurement table, and dashboard queries read that table.  Every job is a
``DataFrame -> DataFrame`` transform so the same code serves batch runs and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
