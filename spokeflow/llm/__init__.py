"""Operators that prepare a text corpus for training language models. See README.md in this folder for usage.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text` and returns it with additional
columns, following these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters. Text is never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input gives empty output.
- Other columns pass through, including nulls, but a column with the same name as an output column is overwritten.
"""
