"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to a folder of tables and reports compact digests of their results.
"""
