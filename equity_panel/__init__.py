"""equity_panel: a Spark-native daily equity data pipeline.

The package lands raw vendor price bars, scraped index constituent pages and
downloaded five-factor files, reshapes prices between the wide raw layout and
the long processed layout, computes per-ticker geometric returns at several
row lags, joins them to the daily factors, and publishes every dataset as
calendar-partitioned Parquet with a manifest.  On top of that pipeline sit
performance, risk, data-quality and universe reports.

Every transform is a function from DataFrames (or Columns) to DataFrames, built
from Spark's own readers, windows, joins and aggregates so that Catalyst plans
the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
