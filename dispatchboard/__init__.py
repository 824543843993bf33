"""Keep a live board of recent emergency-dispatch calls with Spark.

A refresh cycle reads four source tables of a dispatch centre (calls,
locations, comments, unit history), extracts the open calls of the last few
minutes with their address, joins each call's visible comment lines into one
ordered narrative, counts the units that arrived, merges the results into a
keyed board and removes closed or expired rows.  Every step is a
``DataFrame -> DataFrame`` operator; ``plans`` composes them into one refresh,
a multi-tick replay and data checks, and ``streaming`` keeps the board current
from a stream of clock ticks.
"""

from dispatchboard.settings import BoardSettings, DEFAULT_SETTINGS

__all__ = ["BoardSettings", "DEFAULT_SETTINGS"]
