"""Preparing text corpora for language-model training.

Each module holds one step and works on any DataFrame with an id and a text
column. ``jobs`` applies the steps to a folder of tables.
"""
