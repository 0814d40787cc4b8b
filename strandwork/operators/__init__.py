"""DataFrame-to-DataFrame operators used to build the jobs."""
