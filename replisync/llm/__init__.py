"""Operators that prepare text, web pages and vectors for model training.

Each module holds one operator with its own general interface; ``jobs`` runs
them over a folder of stored tables.  Everything is partitioned and shuffled by
Spark; numpy and Arrow only do the arithmetic inside a task.
"""
