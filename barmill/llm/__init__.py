"""Operators that turn a raw corpus into training data for language models.

* ``language_id`` and ``toxicity``: classifiers built on the character models in ``kneser_ney``.
* ``simhash`` and ``substring_dedup``: near-duplicate documents and duplicate substrings.
* ``decontamination``: verbatim overlap with benchmarks.
* ``pii`` and ``licenses``: PII and licence detection using only Spark SQL functions.
* ``html_extraction``: main text extraction from web pages.
* ``impact_search``: exact nearest neighbour search by inner product.
* ``piece_sampling``: sampling and decoding of SentencePiece segmentations.
* ``queries``: each operator applied to a folder of Parquet tables.

Functions named ``with_...`` return every input row exactly once, with its original columns plus the
documented new ones. A new column replaces an input column of the same name; no other column names
are reserved.

Nothing else in ``barmill`` depends on this package.
"""
