"""The analyses: plain functions from DataFrames to a lazy DataFrame."""
