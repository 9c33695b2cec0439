"""Hiring payback model on Spark.

Compares two ways of filling a role over a monthly horizon, for any number of
comparisons at once: sponsoring a worker's visa and keeping them (the
``sponsorship`` arm) against rehiring every few months (the ``no_sponsorship``
arm). From tables of assumptions, fees and calendar periods the model projects
monthly benefits and costs, rolls them up into annual and cumulative results,
and finds the month in which sponsorship pulls ahead.

Sub-packages:

* ``payback.sources``   reading, parsing, exporting and cataloguing tables
* ``payback.functions`` column helpers: money rounding and scans
* ``payback.operators`` the model, its reports, validation and revision merging
* ``payback.plans``     whole jobs over a folder of input tables
* ``payback.streaming`` Structured Streaming jobs over the revision stream
"""

__all__ = ["schemas"]
