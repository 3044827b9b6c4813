"""Reports and derivations that transform input tables into a DataFrame.

Each has a `query_` wrapper that loads tables from a location and runs it with default arguments.
Input tables are used as is, without cleaning. Where supported, `limit=None` returns all rows.
Most functions only build a lazy plan. Some first count or sample their input to choose a plan,
and graph algorithms run iteratively.
"""
