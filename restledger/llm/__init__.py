"""Preparing text for language-model training: cleaning, deduplication,
mixing, token counts, packing, chat formatting and vector search."""
