"""Preparing text corpora for training language models: filters, deduplication, scans, tokens, packing.

Every operator takes a table of documents (``doc_id``, ``text``) and returns a DataFrame. The queries
over a folder of tables are in ``queries``; nothing else in feedlens imports this package.
"""
