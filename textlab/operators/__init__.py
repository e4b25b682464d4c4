"""DataFrame-to-DataFrame steps. Each takes and returns lazy DataFrames."""
