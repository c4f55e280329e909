"""Graph algorithms for the retweet and hashtag networks.

Each algorithm iterates joins and aggregations until convergence and checkpoints its state to shared
storage, so losing an executor requires recomputing at most a few steps.
"""
