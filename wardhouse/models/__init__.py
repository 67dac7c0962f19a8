"""Predictive models for planning: readmissions, length of stay, claim denials and daily volumes.

Each module provides a function that builds examples from the production tables, ``train`` to fit and save a model on
examples before a cutoff date, and ``score`` to apply a saved model to later examples.
"""
