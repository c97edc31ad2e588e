"""wardline: intensive-care severity scoring as Spark jobs.

The package turns coded bedside observations into hourly, gap-filled feature
windows, scores them with recurrent models, and keeps a score registry with
ward indicators.  Every operator is a DataFrame -> DataFrame function; the
``jobs`` module wires them to a folder of Parquet tables.
"""

__all__ = ["jobs"]
