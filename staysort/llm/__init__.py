"""Operators for preparing language-model training text at corpus scale.

Every operator takes and returns DataFrames, reads whole texts, and treats a null text as
an empty one. `queries` applies each of them to the tables of a data folder.
"""
