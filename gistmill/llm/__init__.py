"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` (integer) and `text`
columns and returns all input rows with additional columns. Other columns pass through unchanged,
including nulls, but an output column overwrites any input column with the same name
(case-insensitive). Empty input returns an empty DataFrame with the usual output schema. Texts are
always processed in full.
"""
