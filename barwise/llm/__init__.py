"""Operators that prepare text corpora for training language models: deduplication, quality and toxicity
filters, decontamination, redaction, scoring, nearest neighbours, token files and packing."""
