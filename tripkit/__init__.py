"""tripkit: Spark-native reporting on metered taxi trips.

The library reads monthly trip files (whose column types drift over the
years), joins them to the zone lookup, and produces the trip-rate, speed and
tip reports together with the audits, approximations, graph, model and
streaming jobs built on the same data. Everything is a DataFrame plan that
Catalyst optimizes; nothing is collected to the driver except bounded
metadata (file listings, a handful of report rows).
"""

__version__ = "0.1.0"
