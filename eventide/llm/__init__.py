"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and a ready-made job
that applies it to a folder of tables: quality rules, benchmark
decontamination, token files, page text, token counts, packing, near-duplicate
grouping, chat formatting, pseudonyms, toxicity grades, lexical search,
spelling variants and near-duplicate vectors.
"""
