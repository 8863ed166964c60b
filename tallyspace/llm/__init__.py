"""Operators for building language-model training data out of document tables.

Nothing else in the library imports this subpackage.
"""
