"""Prepare text corpora for training language models: filter, deduplicate, mix, pack, store.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise,
every operator follows these rules:

- Null text is treated as an empty string, and texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. Where they are passed through, a result column replaces
  any input column of the same name.
- Results are deterministic and independent of partitioning.
"""
