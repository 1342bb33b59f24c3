"""panelkit: Spark jobs that turn landed development-indicator feeds into an
analysis-ready economy-by-year panel.

Subpackages
-----------
functions   scalar column expressions (year parsing, casts, rounding)
operators   DataFrame operators (cells, pivots, fills, joins, statistics)
sources     readers for the landed feeds and the versioned table store
plans       the staged loads, the panel, and the queries built on them
streaming   continuous versions of the snapshot, survey and panel jobs
"""

__version__ = "0.1.0"
