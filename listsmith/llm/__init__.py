"""Operators that clean, label and mix text corpora for language-model training.

Each module holds one operator over a table of documents, conversations or vectors. All of them
take and return DataFrames and keep every row unless dropping rows is their purpose.
"""
