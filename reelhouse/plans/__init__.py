"""The catalog jobs, as functions from DataFrames to DataFrames."""
