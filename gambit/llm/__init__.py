"""Text preparation for language-model training: filters, deduplication, tokens and chat samples."""
