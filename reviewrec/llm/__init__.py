"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- each input row produces one output row, so duplicate rows get identical results;
- null text is treated as empty, and a null ``doc_id`` is kept and sorted last;
- texts are never truncated;
- only the required columns are read, so extra columns cannot cause name collisions;
- empty input produces an empty result with the usual schema.
"""
