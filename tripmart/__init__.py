"""tripmart: a Spark-native warehouse for taxi and for-hire trip records.

Raw monthly trip tables of four services (yellow, green, FHV, FHVHV) and a zone
lookup are deduplicated, conformed, tagged with the quality rules they break,
split into valid and quarantined rows, shaped into a star schema, checked, and
summarised into monthly and yearly trip reports.  Every step is a DataFrame
transformation that Catalyst plans; I/O happens only at the edges.
"""

__all__ = ["session", "services"]
