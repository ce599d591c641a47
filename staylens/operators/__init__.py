"""The reports, grouped by business area.

Each function takes DataFrames with the columns of the declared schemas and
returns a DataFrame; nothing is computed until the caller acts on it.
"""
