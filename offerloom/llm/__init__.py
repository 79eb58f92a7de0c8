"""Operators that turn a web crawl into training data for language models.

* ``html_extraction``  main content extraction using tag-path ratios
* ``language_id``      language identification using Kneser-Ney character models
* ``quality``          quality scoring using boosted trees over text statistics
* ``toxicity``         toxicity scoring with evidence, using labelled nearest neighbours
* ``line_dedup``       removal of lines repeated within a site
* ``exact_dedup``      exact deduplication using two-pass Bloom filtering
* ``jaccard_join``     near-duplicate detection using an exact size-aware set similarity join
* ``pivot_search``     exact top-k inner product search using a pivot table
* ``bpe``              byte-level BPE encoding and decoding
* ``packing``          fixed-length sequence packing using best-fit bin packing with conflicts

``jobs`` applies each operator to the tables in a corpus directory. Operators that add columns
overwrite columns of the same name and preserve the rest. Nothing outside this package depends on it.
"""
