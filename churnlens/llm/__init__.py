"""Preparation of text corpora for language-model training: dedup, filters, tokens, chat data.

Every operator takes and returns DataFrames and names the columns it reads. Operators select those
columns first, so further columns of the input, whatever their names, change nothing.
"""
