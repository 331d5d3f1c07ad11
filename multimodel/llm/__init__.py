"""Preparing text corpora for training language models: filtering, near-duplicates, mixing, packing.

Each module holds one operator with a general DataFrame interface and the job that applies it to a
folder of tables. Nothing else in the library imports this subpackage.
"""
