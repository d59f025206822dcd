"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function on DataFrames with its own
parameters, and a function of (spark, tables_dir) that applies it to a whole
table. All of them read null texts as empty, take only the columns they are
told to use (other columns, whatever their names, are ignored) and return an
empty result for an empty table.
"""
