"""Text corpus preprocessing for language model training.

Operators take documents with the columns `doc_id` and `text`, or pages with `page_id`, `url`
and `html`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Null IDs are passed through like any other ID, and duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Operators that return their
  input rows preserve them, unless an output column overwrites one with the same name.
"""
