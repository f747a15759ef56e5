"""Preparing text for language-model training: de-duplication, filtering, formatting, search and mixing."""
