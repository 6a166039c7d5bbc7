"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are ignored unless
documented as passed through. Null text is treated as an empty string, and empty input produces empty output. Ids
are expected to be unique; each operator documents how it handles duplicate or null ids.
"""
