"""lakecrawl: crawl folders of raw CSV and JSON-lines files into a Spark catalog,
profile and curate them, and convert them to flat CSV with declared column mappings.

Every job is a plain function over Spark DataFrames. Paths, table names and
mappings are arguments; nothing is read from a fixed location.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
