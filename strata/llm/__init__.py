"""Operators for preparing language-model training data.

Each module holds one operator with its general interface; ``jobs`` applies
the operators to a folder of tables.
"""
