"""Text-corpus operators for language-model training data: scoring,
filtering, deduplication, decontamination, tokenization and formatting."""
