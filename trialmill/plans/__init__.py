"""The registry transformations and analyses, as functions from DataFrames to a DataFrame."""
