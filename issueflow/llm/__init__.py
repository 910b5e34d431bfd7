"""Preparation of text corpora for language-model training: cleaning, selection, mixing and packing."""
