"""DataFrame operators: each takes DataFrames and returns a DataFrame.

Operators take column names and parameters, never paths, and know nothing
of where their inputs live.
"""
