"""eventlens: batch and streaming analytics for code-hosting activity events on Spark.

The library lands hourly gzipped JSON event archives in a lake, loads them day by day into a
partitioned raw table under a bad-record budget, flattens the nested events into a staging view,
builds daily, per-type and hour-by-weekday marts, checks their quality, and offers further
activity, payload, profiling, approximate and streaming analyses over the same tables.

Every transformation is a DataFrame function; jobs that read tables by location live in
``eventlens.plans``.
"""

__all__ = ["schema", "session"]
