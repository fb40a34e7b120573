"""Approximate nearest neighbour search using balanced posting lists (Chen et al., "SPANN", NeurIPS 2021).

``centroids`` provides the in-memory index: the centroids of balanced clusters and a graph for searching them.
``lists`` assigns each vector to its nearest posting list and replicates boundary vectors to a few more. Queries probe
the lists whose centroid distance is within a ratio of the nearest one's, plus compact lists slightly further away.
"""
