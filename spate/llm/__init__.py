"""Text corpus preprocessing for language model training. The rest of the library does not import this package.

==================  ==========================================================================
``toxicity``        detects toxic passages as maximum-scoring segments and scores documents
``near_duplicates`` clusters near-duplicates with HyperMinHash sketches and exact verification
``substrings``      deduplicates repeated substrings using recompression
``mixing``          mixes sources to target weights with weighted fair queueing
``packing``         packs sources into training windows with deficit round-robin
``token_counts``    counts tokens, skipping merges for input that is already a single token
``records``         writes and reads token ids as checksummed records with an offset index
``sharding``        assigns documents to a weighted hierarchy of regions, racks and shards
``fingerprints``    fingerprints texts with closed syncmers for comparison and alignment
``neighbours``      finds nearest embeddings using stable projections and kd-trees
``infilling``       applies fill-in-the-middle, splitting with one repeated-capture match
``conversations``   repairs role ordering with weighted CYK parsing
``encoding``        encodes texts, deduplicating content-defined chunks, and decodes token ids
==================  ==========================================================================

Operators take a *documents* DataFrame with ``doc_id``, ``text`` and, where required, ``source``.
Null text is treated as empty. Additional columns may have any name: reports drop them, and
functions that return documents pass them through unchanged. Empty input produces an empty result.
"""
