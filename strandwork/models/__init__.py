"""Jobs that train models on a study, with the same calling convention as ``strandwork.jobs``.

Spark aggregates the data into fixed-size statistics, and only the fit to those runs on one node.
Jobs use no random state and round their results, so reruns produce identical rows.
"""

# Decimal places in results; Spark's floating-point summation order only affects later digits.
RESULT_DIGITS = 8
