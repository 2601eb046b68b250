"""Operators that prepare text for training language models: token counts, deduplication,
formatting, filtering, extraction and packing. Nothing else in the library imports them."""
