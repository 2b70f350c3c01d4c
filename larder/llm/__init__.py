"""Preparing text corpora for language-model training: scoring, deduplication, decontamination, sharding, packing and archiving."""
