"""Text corpus preprocessing for language model training.

The package builds on the library's shared helpers, and nothing else in the library depends on it.

* Filtering: ``url_filter``, ``line_rules``, ``quality_classifier``, ``personal_data``.
* Deduplication: ``simhash``, ``substring_dedup``, ``embedding_dedup``.
* Tokenisation: ``unigram``, ``packing``, ``token_counts``.
* ``queries``: runs each operator on its input table in a data directory.

Operators that add columns overwrite existing columns of the same name and preserve all others. Empty input produces
an empty result with the usual output schema.
"""
