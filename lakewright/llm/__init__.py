"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting operators read only
those two columns, and operators that filter or rewrite documents preserve their input columns, so additional
columns may have any name. Null text is treated as empty, and an empty corpus produces an empty result.
"""
