"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame that works on
whole texts, keeps every row it is not asked to drop, and spreads over a cluster.
:mod:`invoice_marts.llm.queries` applies them to the tables of a data folder.
"""
