"""Text corpus preprocessing for language model training.

``html_extraction``  main text extraction from web pages using a minimum cut
``language_id``      language identification using prediction by partial matching
``quality``          quality filtering based on divergence from reference text
``jaccard_join``     near-duplicate detection using an exact similarity join
``substring_dedup``  word window deduplication using Rabin-Karp hashes
``suffix_dedup``     byte substring deduplication using suffix arrays
``decontamination``  benchmark decontamination using a suffix automaton
``piece_encoding``   SentencePiece encoding (Viterbi search) and decoding
``token_counts``     SentencePiece token counting using a trie of pre-tokens
``token_files``      token id storage in seekable zstandard files
``queries``          predefined reports over a directory of Parquet tables

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Operators read only their documented
columns, so other columns may have any name. Nothing else in the library depends on this package.
"""
