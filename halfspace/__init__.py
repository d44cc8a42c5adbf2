"""Football match analytics on Apache Spark: from feed responses to scouting percentiles."""

__version__ = "0.1.0"
