"""Prepare text corpora for training language models: filter, deduplicate, mix and encode.

Document operators read the columns ``doc_id`` (an integer) and ``text``. They all tolerate
duplicate and null ids, and treat null text as an empty string. Nothing else in the
library depends on this package.
"""
