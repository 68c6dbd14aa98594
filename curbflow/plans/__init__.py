"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by the jobs that apply them to the tables
in a directory and write any persistent outputs.
"""
