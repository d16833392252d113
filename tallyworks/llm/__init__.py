"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and packing."""
