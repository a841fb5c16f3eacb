"""Preparation of language-model training data from crawled documents.

Each module holds one operator as a DataFrame -> DataFrame function:

    warc             web archives with revisit records and a two-level capture index
    packing          documents packed into token sequences of fixed length
    decontamination  benchmark passages found in documents
    chat             conversations as training text with a loss mask
    pii              personal data found and redacted
    language         language identification
    quality          quality scores by labelled neighbours
    simhash          near-duplicate texts by fingerprints
    vectors          near-duplicate embeddings
    token_counts     unigram token counts
    merkle           hash trees that prove single rows of a dataset
    whitening        uncorrelated components of embeddings
    secret_scan      credentials found

`queries` applies them to a folder of Parquet tables.
"""
