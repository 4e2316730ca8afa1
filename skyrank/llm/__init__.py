"""Preparing text corpora for language-model training, on Spark.

Every module holds one operator that takes and returns DataFrames:

- ``decontaminate``: benchmark questions found in documents, also with other numbers, names and units.
- ``licenses``: licence notices and texts found by word-bigram similarity.
- ``simhash``: near-duplicate documents by fingerprints within a few differing bits.
- ``repeats``: passages that occur in earlier documents, with their offsets.
- ``warc``: web archives written with an index and read back by byte ranges.
- ``token_codes``: token ids in directly addressable files.
- ``toxicity``: a character n-gram classifier.
- ``neighbours``: nearest vectors through learned partitions.
- ``mixing``: sources mixed to target weights.
- ``sharding``: balanced shards on a consistent-hash ring.
- ``centroids``: exact clusters of vectors around centroids.
- ``languages``: the language family of a text, then its language.
- ``word_runs``: words that repeat periodically.

``jobs`` applies each of them to the tables of a folder. Nothing else in the
library imports this subpackage.
"""
