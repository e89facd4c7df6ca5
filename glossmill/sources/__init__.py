"""Reading, validating and storing the corpus: record feeds, document files and tables."""
