"""Operators that prepare text, pages and embeddings for language-model training.

    bytepair     exact token ids of whole texts, remembering repeated words
    words        hashes of all words and word shingles of many texts at once
    links        connected components of a link table
    toxicity     subsequence-kernel SVM for insults
    page_text    main text of web pages from flat blocks
    neighbours   multi-index hashing over learned binary codes
    contamination  benchmark items found inside documents
    packing      best-fit packing planned on the histogram of lengths
    quality      ordinal regression on graded ratings
    secrets      credentials, and credential parts that only count together
    simhash      near-duplicate groups by SimHash fingerprints
    pair_grammar token ids stored as a compact grammar with random access
    recount      token counts kept up to date under edits
    queries      one (spark, root) function per job over the tables
"""
