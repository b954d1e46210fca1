"""Preparing text corpora for language-model training: scoring, cleaning, mixing and encoding documents."""
