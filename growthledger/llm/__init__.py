"""Training data preparation for language models: cleaning, filtering, deduplication, mixing and formatting."""
