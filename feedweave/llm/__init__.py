"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents, pages or URLs; the
thin jobs over a folder of tables are in ``jobs``.

  quality_classifier  linear text-quality scorer trained on labelled rows
  quality_rules       rule cut-offs with a guaranteed false-rejection limit
  exact_dedup         one document of each group of identical texts
  simhash_dedup       near-duplicate components by fingerprint distance
  html_extraction     main text of web pages from templates deduced per host
  url_filters         allow and block rules for hosts and path prefixes
  token_counts        tokens per document
  piece_encoding      encoding and decoding with a piece vocabulary
  language_model      recurrent language-model scores
  packing             training sequences of fixed length from whole documents
"""
