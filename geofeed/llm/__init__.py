"""Jobs that prepare a text corpus for language-model training.

Each module holds one operation on a table of documents, pages or vectors:
fingerprints, sharding, toxicity, packing, quality, tokenisation, near-duplicate
search, dated URL lists and language-model scores. Every function takes and
returns DataFrames.
"""
