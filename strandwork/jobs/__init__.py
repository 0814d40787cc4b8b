"""Batch jobs, by subject.

A job takes a session and a study, or the folder of a study's tables, and returns its result as a
DataFrame. Jobs that also produce files take an ``output`` folder, and write only if it is given.
"""
