"""seriesvault: a revision-aware loader for published statistical time series.

Series are enumerated from code lists, fetched in throttled request batches,
reshaped into long observations, and folded into a star schema: dimensions
with stable surrogate keys, a fact table holding each cell's latest value,
and an append-only archive of every value a later run revised.

Every operator is a function from DataFrames to DataFrames; only the
``sources`` modules and :class:`seriesvault.plans.warehouse.Warehouse`
touch storage.
"""

__version__ = "0.1.0"
