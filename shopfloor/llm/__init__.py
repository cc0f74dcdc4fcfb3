"""Operators for preparing text corpora: cleaning, matching, scoring and mixing documents."""
