"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Operators take a table of documents with an integer ``doc_id`` and a string ``text``. They all follow the
rules below; operator-specific behaviour is described in each docstring.

- Null texts are treated as empty. Texts are never truncated.
- Operators read only the columns they specify, so other columns may have any names and values.
- Row-wise operators return one output row per input row, regardless of its id.
- Operators that compare or order documents reference them by id and drop rows with a null id. Rows with the
  same id but different texts are distinct documents.
- Empty input produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""
