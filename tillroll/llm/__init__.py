"""Prepare text corpora for language model training.

The operators accept three kinds of DataFrame, each of which may have additional columns:

* documents: ``doc_id`` (an integer), ``text``, ``lang`` and ``source``
* pages: ``page_id`` (an integer), ``url`` and ``html``
* embeddings: ``vec_id`` (an integer) and ``embedding``

All operators follow three rules. Empty input produces an empty result with the usual schema. An added
column overwrites any input column of the same name, and all other input columns are preserved regardless of
their names. Texts are processed in full regardless of length. Each operator documents how it handles nulls,
ties and duplicate rows.

Nothing else in the library depends on this package.
"""
