"""Text corpus preprocessing for language model training.

The operators are ``host_reputation``, ``quality``, ``lm_scoring``, ``exact_dedup``,
``jaccard_join``, ``line_dedup``, ``decontamination``, ``packing``, ``token_store`` and ``chat``.
``queries`` applies them to named tables, and ``support`` contains shared utilities.

In this package, whitespace means the space character and U+0009 to U+000D, lowercasing affects only
A to Z, and null text is treated as empty. No other part of the library imports this package.
"""
