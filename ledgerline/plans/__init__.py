"""Whole jobs: read input tables or landed files, return (and write) results.

Every job takes the folder holding its input tables as an argument, so the
same job runs over any copy of the data.
"""
