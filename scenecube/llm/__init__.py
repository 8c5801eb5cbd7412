"""Preparation of text corpora for language-model training, as Spark jobs.

Image archives come with captions, product documents and crawled pages; these
operators turn such text into training data: near-duplicate and repeated-passage
removal, language, licence, address and benchmark checks, scoring, source mixing
and token files.
"""
