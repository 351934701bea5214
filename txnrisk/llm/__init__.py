"""Preparing text corpora for language-model training: quality, language, duplicates, mixing, packing and more."""
