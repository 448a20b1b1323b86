"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, null
texts are treated as empty, null ids sort last, duplicate rows get identical results, other columns are neither read
nor overwritten, and an empty corpus produces an empty result.

The rest of the library does not depend on this package.
"""
