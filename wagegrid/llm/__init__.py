"""Operators for preparing text corpora for language-model training.

Nothing else in ``wagegrid`` imports this subpackage.
"""
