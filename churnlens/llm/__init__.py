"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings):
deduplication, filtering, sanitising, tokenising, sharding and packing.
``queries`` applies them to whole tables with production parameters.

Operators read only the columns they name, so extra columns of any name do no
harm, and return the identifier with their results. Tables that a job reads
more than once are checkpointed in the cluster's shared checkpoint folder.
"""
