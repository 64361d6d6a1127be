"""Prepare a text corpus for training language models: filter, deduplicate, search and tokenize.

Spark handles partitioning, shuffles and joins; within a task, Arrow and NumPy process rows in
batches of bounded size. Operators that add columns overwrite input columns of the same name and
pass all others through.
"""
