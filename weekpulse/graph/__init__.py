"""Algorithms on the bipartite graph of actors and the repositories they work on."""
