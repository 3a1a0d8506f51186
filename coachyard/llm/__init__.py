"""Text corpus preprocessing for language model training.

====================  ==========================================================================
``html_extraction``   Main content extraction from web pages by per-host container path voting.
``url_filter``        URL allowlists and blocklists, backed by a character n-gram logistic model.
``quality``           Repetition filters and line labeling with a conditional random field.
``near_duplicates``   Near-duplicate document clustering with DartMinHash signatures.
``repeats``           Cross-document duplicate passage detection with partitioned suffix arrays.
``decontamination``   Benchmark contamination detection within an edit distance threshold.
``chat``              Deduplication of chat log snapshots, and rendering of conversations as text.
``bpe``               Streaming byte-pair encoding and decoding.
``token_files``       Token ID storage with Simple-8b encoding.
``sharding``          Uniform shuffling into shards of exact sizes.
``alignment``         Token alignment between two tokenizers, split at shared token boundaries.
``vector_codes``      Product quantization (a byte per subvector) with anchors-hierarchy k-means.
``language``          Language identification, marginalizing over all subword segmentations.
====================  ==========================================================================

Each operator takes and returns DataFrames. An operator that adds columns overwrites input columns
of the same names and passes all others through. ``queries`` applies them to a directory of tables.
"""
