"""Column expressions for paths, intervals, text and DNA."""
