"""Batch jobs over a folder of topic dumps, one function of (spark, tables_dir) each.

- ``dumps``: decoding, duplicates, offsets, gaps, lateness, volume, quality.
- ``online``: counts of online values and reports built on them.
- ``model``: the word model and its statistics.
- ``consumers``: committed positions, regressions and lag of consumer groups.
- ``feeds``: reproducible test-word feeds.
"""
