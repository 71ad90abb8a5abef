"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents: near-duplicate
detection, removal of benchmark passages, language identification, cleaning,
license scans, replacement of personal data, toxicity grading, token counts,
packing, and web-archive derivatives. ``jobs`` applies them to the tables of a
location. Nothing else in the library depends on this package.
"""
