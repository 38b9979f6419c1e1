"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators share these conventions:

- They take a DataFrame with ``doc_id`` and ``text`` columns and process each text in full.
- Other columns pass through. Output columns overwrite input columns of the same name, except in
  the ``drop_`` and ``redact_`` functions, which return exactly the input columns.
- Offsets are zero-based and measured in code points. End offsets are exclusive.
- Operators that take a ``Scratch`` materialize intermediate tables there and return a lazy result
  that reads from them, so it must stay open until the result has been consumed.
"""
