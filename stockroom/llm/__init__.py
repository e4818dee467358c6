"""Preparing text corpora for language-model training, at the scale of a cluster.

Each module holds one operator with a general interface over DataFrames, and
a thin function of ``(spark, folder)`` that applies it to the stored tables.
"""
