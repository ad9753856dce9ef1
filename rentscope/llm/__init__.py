"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents, web pages or conversations:
quality and toxicity scoring, exact and near duplicates, repeated passages,
benchmark leaks, sequence packing, token files, byte-pair encoding, web archives,
shared conversation starts and conversation repair.
"""
