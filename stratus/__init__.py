"""stratus: a Spark engine for weather observations.

Flattens and checks landed weather API responses, stores observations in a
month-partitioned table with a two-year lifetime, answers current-weather,
history and statistics queries, builds daily and hourly rollups, and keeps
running averages over a live message stream.
"""

__version__ = "0.1.0"
