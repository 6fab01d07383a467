"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, tokenising, archives and shards."""
