"""Preparation of text corpora and embeddings for training language models.

Every module holds one job over whole tables: sharding, nearest neighbours,
source mixing, benchmark decontamination, toxicity, URL lists, pseudonyms,
quality, near-duplicates and licence notices.  ``queries`` applies each of
them to the tables of a data folder.
"""
