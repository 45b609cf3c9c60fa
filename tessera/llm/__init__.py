"""Operators for preparing language-model training data: tokens, copies, quality, packing, archives."""
