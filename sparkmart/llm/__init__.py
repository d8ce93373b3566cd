"""Operators that turn crawled pages and raw documents into training data for language models.

``warc``             web archives with a record index and coalesced range reads
``simhash``          near-duplicate clustering with covering locality-sensitive hashing
``language_model``   perplexity scoring with a hierarchical Pitman-Yor model
``mixing``           source mixing to match target weights
``fingerprints``     document fingerprinting with winnowing
``toxicity``         a convolutional classifier with per-language thresholds
``decontamination``  detection of benchmark passages in documents
``secret_scan``      credential detection based on the number of owners sharing a value
``chat``             one training example per assistant turn
``token_shards``     token ids in shuffled, fixed-stride binary shards

``queries`` applies each operator to the tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
