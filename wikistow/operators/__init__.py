"""The archive job's steps, each a function from DataFrames to a DataFrame."""
