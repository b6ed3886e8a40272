"""Business operators: each takes DataFrames and parameters and returns a DataFrame.

Operators use built-in Spark expressions only, run no actions and register
no views, so Catalyst sees one plan per report and can prune, push down and
pick join strategies freely.
"""
