"""Interval, sequence and k-mer analytics for sequencing studies, built on PySpark."""

from strandwork.study import Study

__all__ = ["Study"]
