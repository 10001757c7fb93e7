"""Operators that prepare text corpora for language-model training.

Each module takes plain DataFrames with the columns it names in its
docstrings, reads no other column, and keeps nothing whole on the driver.
``run_*`` functions apply an operator to the tables of one folder.
"""
