"""Loan jobs, organized into one package per subject area.

Each package contains DataFrame transformations, a `queries` module that runs them on the tables in a
data directory, and a `sql/` directory with reference SQL for each result that has an exact equivalent.
"""
