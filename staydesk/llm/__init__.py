"""Preparation of text corpora for language-model training.

Language identification, fingerprints, quality rules, exact and near deduplication,
tokenisation, token counts, packing and a quality classifier, each as a Spark job
over a table of documents. Nothing else in the library imports this package.
"""
