"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions:
token counts, token files, language identification, exact and near
deduplication, sequence packing, URL filtering, quality rules, toxicity
scoring and source mixing. ``queries`` applies them to a folder of tables.
"""
