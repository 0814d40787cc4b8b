"""Writers for ordered text files, tables and restartable outputs."""
