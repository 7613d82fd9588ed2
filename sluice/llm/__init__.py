"""Operators for preparing text corpora: filtering, deduplication, scanning, tokenising and scoring."""
