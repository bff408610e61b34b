"""Text corpus preprocessing for language-model training.

=================== ===========================================================================
``warc``            Write and read Zstandard-compressed web archives
``url_filter``      Allow or block pages using rules and a URL classifier
``quality``         Filter out documents whose tokenization is atypical for their language
``boilerplate``     Remove lines that a site repeats on many of its pages
``jaccard``         Find near-duplicates by exact Jaccard similarity of word shingles
``repeats``         Remove long duplicated byte strings (exact substring deduplication)
``decontamination`` Find benchmark items in documents with fuzzy matching
``bpe``             Encode and decode with a byte-level BPE vocabulary compiled to an automaton
``token_files``     Store token ids compactly, with random access to every token
``chat``            Convert conversations to token ids and loss masks
=================== ===========================================================================

``queries`` runs these on a folder of tables. Nothing outside this package depends on it.
"""
