"""Operators that prepare text for training language models: quality ranking,
near-duplicate and repeated-passage removal, language-model scoring, packing,
URL trust, decontamination, page extraction and chat formatting."""
