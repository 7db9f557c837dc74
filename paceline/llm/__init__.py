"""Operators that turn raw web text into training data, each a DataFrame function.

Cleaning (``quality_rules``, ``html_blocks``, ``language_id``), deduplication
(``jaccard_join``, ``passage_dedup``), selection (``source_mix``,
``license_scan``, ``top_products``) and tokenisation (``bpe``, ``chat_format``).
``queries`` applies each to its table in a data folder.
"""
