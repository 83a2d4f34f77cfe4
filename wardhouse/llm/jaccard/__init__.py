"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. `shingles` converts each text to a sorted array of shingle hashes and a bitmap signature.
2. `prefixes` uses prefix filtering to guarantee that similar sets share a bucket, avoiding an all-pairs comparison.
3. `tiles` splits each bucket into size-banded tiles. Within a tile, bitmap popcounts give an upper bound on the
   overlap of two sets, and the remaining candidate pairs are verified by intersecting their sorted arrays.
4. `join` runs these steps and returns similar pairs, connected components or the deduplicated documents.
"""
