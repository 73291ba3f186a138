"""Weather and electricity-demand analytics on Spark.

The package turns an archive of landed HTTP responses (daily station
temperatures, daily grid-region energy data and hourly fallback series) into
daily weather and energy tables, keeps a merged history of ingest runs, checks
the data's quality and relates energy use to temperature.

Everything is a plain function from DataFrames (or a table folder) to a
DataFrame, built from Spark's own expressions so Catalyst can prune, push
down and plan the work.
"""

__version__ = "0.1.0"
