"""Annotators that are trained on labelled data, saved, and applied to the corpus."""
