"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and the names of its id and text columns, and
returns a new DataFrame. ``propgraph.llm.jobs`` applies them to whole tables.
"""
