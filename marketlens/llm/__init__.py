"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames with its own docstring, and a
ready-to-run job that takes ``(spark, tables_dir)``.  Nothing outside this
package imports it.
"""
