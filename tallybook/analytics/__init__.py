"""Analytics transformations that take DataFrames and business parameters and return a DataFrame."""
