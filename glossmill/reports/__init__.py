"""Audits, corpus statistics and training data for relation extraction."""
