"""Operators for preparing language-model training data, and the queries built on them."""
