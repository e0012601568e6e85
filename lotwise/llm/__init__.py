"""Operators for preparing text corpora: mixing, language identification,
fingerprints, token counts, licence scans, near-duplicate joins, sharding,
web archives, benchmark decontamination and language-model scoring."""
