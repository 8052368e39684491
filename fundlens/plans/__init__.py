"""User-facing queries. Each takes DataFrames (and parameters) and returns a
lazy DataFrame; the ``*_query`` wrappers read the landed tables from a folder."""
