"""Operators that prepare text for language-model training.

Every operator takes and returns DataFrames and works on tables of any size;
:mod:`shelfcast.llm.queries` applies each one to a folder of tables.
"""
