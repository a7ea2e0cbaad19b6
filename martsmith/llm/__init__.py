"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``corpus_queries`` applies them
to whole tables of a source folder. Nothing outside this package imports it.
"""
