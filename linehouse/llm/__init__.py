"""Prepare a text corpus for training a language model.

The operators take ``docs``, a DataFrame with a string column ``text`` and, where documented, a long
``doc_id``. Unless documented otherwise, all of them follow these rules:

- All input rows and columns are preserved, and output columns are added. An input column with the
  same name as an output column is overwritten; no other names can collide.
- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each row is evaluated on its own text, and duplicate rows are preserved.
- An empty input produces an empty DataFrame with the usual output schema.
"""
