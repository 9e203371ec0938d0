"""Reports and analyses, implemented as DataFrame transformations.

Each subpackage has a ``queries`` module that runs them with default parameters on the tables
in a data directory.
"""
