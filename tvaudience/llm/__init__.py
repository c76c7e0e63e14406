"""Training-data preparation: deduplication, filtering, extraction, mixing and packing of text corpora."""
