"""Text corpus preparation for language-model training. Not imported by the rest of the library.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless
documented otherwise, they all follow these rules:

- Each input row, including duplicates, produces one output row. Empty input produces empty output.
- Null text is treated as empty. A null `doc_id` is preserved and sorts last.
- Texts are never truncated.
- Other columns pass through, unless an output column of the same name overwrites them.
"""
