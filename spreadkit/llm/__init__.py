"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames: chat rendering, sequence packing, document
fingerprints, language identification, similarity joins of texts and of embeddings, secret
scans, a quality classifier and byte-pair encoding.
"""
