"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and runs as Spark jobs:

==================  ====================================================================
``licenses``        ordered licence signatures with overlap resolution
``contamination``   benchmark items contained in documents
``near_duplicates`` near-copies by similarity sketches, confirmed on full shingle sets
``mixing``          token quotas that mix sources to target weights
``vectors``         near-duplicate embeddings by an epsilon grid order join
``sharding``        shards under a byte limit by extendible hashing
``url_rules``       allow and block rules for web addresses
``main_text``       the article text of web pages
``toxicity``        a counterfactually regularised toxicity classifier
``secrets``         credentials in text, with a random forest against false alarms
``whitening``       principal components of embeddings by Lanczos bidiagonalisation
``languages``       the language of a text by cross-parsing entropy
``conversations``   the cheapest repair of the turn structure of chat transcripts
==================  ====================================================================

``queries`` applies each to its table under a folder of Parquet tables.
"""
