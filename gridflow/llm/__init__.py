"""Operators that prepare text, pages, vectors and conversations as training data.

Every operator takes DataFrames and column names and returns a DataFrame.
``gridflow.llm.queries`` applies each of them to a whole table of a data folder.
"""
