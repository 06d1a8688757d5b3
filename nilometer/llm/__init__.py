"""Preparation of text corpora for language-model training: page extraction, URL and
quality filters, language identification, de-duplication, mixing, sharding, encoding."""
