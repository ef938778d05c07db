"""Latent factor models for retrieval and boosted trees for ranking."""
