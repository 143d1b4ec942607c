"""Whole jobs over tables: the analyser, the collector and the feed parser.

Every job here takes ``(spark, base_dir)``, reads the named tables under
``base_dir`` and returns its result as a DataFrame; the operators it chains
live in :mod:`postline.operators`.
"""
