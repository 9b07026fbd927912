"""Preparing text corpora for language-model training: deduplication, quality and
language classifiers, tokenizer encoding, n-gram scoring, packing and web archives."""
