"""Batch jobs. Each takes a session and a source, then optional settings, and returns a DataFrame.

Jobs that write output also take a target. Without one, they do a dry run that writes to the run's
scratch directory.
"""
