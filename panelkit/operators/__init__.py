"""DataFrame operators for entity-by-period panels.

cells     current value and deliveries of indicator cells
columns   membership filters, renames, lookups, peer-group picks
reshape   pivots, the fan-out collapse, unions, row counters
joins     benchmark, panel-key and period-year joins
fill      forward/backward fills and provenance years
stats     skew-safe exact medians and top-k
"""
