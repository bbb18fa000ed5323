"""Jobs: each public function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``.
"""
