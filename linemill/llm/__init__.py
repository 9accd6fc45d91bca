"""Operators that turn raw documents into training data for language models.

=====================  ==========================================================================
``html_text``          main content extraction from web pages, using line-block distribution
``language``           language identification: family first, then one-versus-one SVMs
``quality_rules``      threshold-based quality rules compiled into a single projection
``quality_model``      a hashed n-gram logistic regression trained with FTRL
``near_duplicates``    near-duplicate clustering, using weighted MinHash signatures from ``darts``
``decontamination``    benchmark contamination detection, using MinHash containment search
``secret_scan``        credential detection, using strength estimates from ``guess_cost``
``licenses``           license text and notice detection, using digests of the normalized text
``packing``            length bucketing with minimal padding, and token-budget batching
``sharding``           shard assignment over a weighted hierarchy of regions, racks and shards
=====================  ==========================================================================

Operators accept any DataFrame with ``doc_id`` and ``text`` columns. An operator that adds columns overwrites existing
columns of the same name and passes all others through, regardless of their names.
"""
