"""Scenario analytics on Spark.

Tables of energy, transport, water and telecoms model results, keyed by run,
year, region and time interval, are cleaned, converted between geographies,
calendars and units, summarised, sampled and compared as plain DataFrame
transformations. Every run, year and variable is a column, so one Spark job
covers a whole ensemble.
"""

__version__ = "0.1.0"
