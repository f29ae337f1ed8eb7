"""clicksift: clickstream analytics on Spark DataFrames.

Raw tracking-beacon log lines become an event table (``operators.beacons``),
events are located by IPv4 range (``operators.geo``) and summarised into
traffic, session, moderation and regional reports.  The same column
functions run in batch jobs and in Structured Streaming jobs
(``streaming``).  Side jobs cover review-tag ranking, versioned keyed
stores, order totals, calendar enrichment, generic relational operators,
sampling and linear regression.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
