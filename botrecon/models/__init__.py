"""The status, category and comment classifiers and their vocabularies."""
