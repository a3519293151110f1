"""DataFrame operators, each a function from input DataFrames to a DataFrame."""
