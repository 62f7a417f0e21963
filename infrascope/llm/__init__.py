"""Operators that prepare text corpora for language-model training.

Each module is one operator over plain DataFrames. They share three habits:
text columns are streamed through tasks in Arrow batches, only keys, hashes
and counts are shuffled where the result allows it, and tables that several
steps read are written to the session's shared checkpoint folder.
"""
