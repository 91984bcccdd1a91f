"""Jobs that prepare text and embeddings for training: filtering, deduplication,
decontamination, formatting, mixing and sharding of whole corpora."""
