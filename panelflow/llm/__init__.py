"""Operators that turn raw documents into training data for language models.

Each module holds one operator with a general interface, and beside it the function that
applies it to a folder of tables.  Nothing else in the package imports this one.
"""
