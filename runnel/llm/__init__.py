"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`runnel.llm.queries` applies them to the
tables of a folder.
"""
