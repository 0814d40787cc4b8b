"""Query plan helpers that limit task size: scratch tables, size-aware joins, blockwise scans."""
