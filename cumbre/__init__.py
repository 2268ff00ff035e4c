"""cumbre: Spark-native analytics for weather-station transects and renewable dispatch.

Raw logger lines from any number of sites (each a coast-to-summit transect of
stations) are cleaned, placed on a regular 15-minute grid, gap-filled, turned
into meteorological, solar and cross-station features, labelled for upcoming
solar ramps and heavy rain, scored, and summarised into dispatch states,
alerts and reports.  Every operator is a DataFrame -> DataFrame transform keyed
by site and station, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["config"]
