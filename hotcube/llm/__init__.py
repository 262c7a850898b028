"""Operators that prepare text for training language models: cleaning,
near-duplicate removal, redaction, tokenization, packing, scoring and search.
Nothing else in the library imports this subpackage."""
