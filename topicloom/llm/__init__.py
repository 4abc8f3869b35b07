"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
preserves all input rows and columns and appends its output columns. An output column replaces any
input column with the same name; no other name collisions are possible.
"""
