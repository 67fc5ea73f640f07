"""Text corpus preparation for language-model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and share this contract:

- Texts are never truncated. Empty input produces an empty result with the usual schema.
- Both columns may contain nulls and duplicates. Rows with the same ``doc_id``, including null, are distinguished
  by their text. When documents are ranked, null ids sort first and ties are broken by ascending text hash.
- Extra columns never affect an operator. If it passes them through, its output columns overwrite any of the same name.
"""
