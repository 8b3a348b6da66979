"""Text corpus preparation for language-model training: filtering, deduplication, token counts, packing and output."""
