"""Exact Jaccard similarity self-join on word shingles, using set relations to avoid redundant comparisons.

Based on Wang et al., "Leveraging set relations in exact set similarity join", VLDB 2017:

1. ``shingles`` sorts each document's shingles by ascending frequency and assigns a *family*, a bucketing key that
   highly similar sets tend to share. The ordering and families affect only performance, never the result.
2. ``index`` builds an inverted index of prefixes, with posting lists split into blocks by set size and sorted by
   position. A block scan stops at the first entry that fails the position filter. The output is the candidate family
   pairs that may contain a *link*, a pair of sets that meets the similarity threshold.
3. ``tiles`` delta-encodes up to a few hundred sets of a family against one base set. Only base sets are intersected
   in full; each member's overlaps are derived from the base's overlaps and the member's delta.
4. ``links`` prunes tile comparisons with a known outcome in large families, partly by using their ``cores``.
5. ``join`` combines these steps and exposes grouping, pair listing and deduplication.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""
