"""Operators that prepare text corpora for language-model training: exact and
near duplicates, decontamination, toxicity, URL lists, secrets, personal data,
packing and token files. Each takes and returns DataFrames."""
