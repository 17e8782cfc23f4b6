"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and the names of the columns it reads, ignores all other
columns, and returns only the columns its docstring names, so extra input columns can
never clash with its own. ``textgraph.llm.queries`` applies each one to a folder of tables.
"""
