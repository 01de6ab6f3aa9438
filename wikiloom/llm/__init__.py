"""Corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

* Null text is treated as empty, and long text is never truncated.
* Each row is one document. Duplicate rows and null ``doc_id`` values are preserved.
* Extra columns never collide with internal columns, whatever their names. Operators that return
  documents pass them through; operators that return metrics drop them.
* Empty input produces an empty result with the usual schema.

``queries`` applies each operator to a directory of tables.
"""
