"""Text corpus preprocessing for language model training.

``toxicity``         scores and filters documents with a character n-gram classifier
``pii``              detects and redacts personal data
``simhash``          groups near-duplicate texts
``embedding_dedup``  groups near-duplicate vectors
``repeats``          removes passages that occurred earlier in the corpus
``decontamination``  removes passages that overlap with benchmarks
``mixing``           samples from sources according to target weights
``sharding``         splits the corpus into balanced, contiguous shards
``token_counts``     counts tokens without materialising them
``chats``            turns messages that quote each other into chat transcripts
``queries``          ready-made ``(spark, data_dir)`` entry points

Documents are rows with a ``doc_id bigint`` and a ``text string``. Operators that return documents
pass all other columns through. An input column named like a documented output is overwritten.
"""
