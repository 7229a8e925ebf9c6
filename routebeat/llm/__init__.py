"""Operators that turn a document corpus into training data for language models.

A documents table has at least an integer `doc_id` and a `text` column. Unless an operator says otherwise:

- null text is treated as empty, and text is never truncated;
- null ids sort last wherever the smallest id is selected;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. Operators that return documents pass them through, and a column added by an
  operator replaces any existing column with the same name.
"""
