"""Preparing text corpora for language-model training: quality, near duplicates,
contamination, personal data, toxicity, licences, web archives and mixing."""
