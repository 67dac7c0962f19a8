"""Corpus operator tests. All texts, pages and URLs are synthetic."""
