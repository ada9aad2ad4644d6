"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id`` and ``text``; other
columns are ignored or passed through untouched) and treats a null text as
empty. Of the rest of the library the modules use only ``logweave.session``.
"""
