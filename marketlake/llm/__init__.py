"""Operators for preparing language-model training text, each a DataFrame job."""
