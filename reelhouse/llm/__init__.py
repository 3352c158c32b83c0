"""Operators for preparing text corpora: token files, de-duplication, mixing, packing, scoring."""
