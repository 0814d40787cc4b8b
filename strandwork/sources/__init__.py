"""Readers that load text files, manifests and stored tables as DataFrames."""
