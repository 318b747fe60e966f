"""Preparation of text corpora for language-model training.

Every operator takes a ``documents`` DataFrame (at least ``doc_id`` and
``text``; other columns are carried or ignored, never relied on) and returns a
DataFrame.  ``jobs`` holds ready-to-run functions of (spark, location).
"""
