"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame.
`queries` applies them to the corpus tables with production parameters. The
rest of the library does not depend on this package.
"""
