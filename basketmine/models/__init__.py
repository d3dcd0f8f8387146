"""Models trained on baskets: classifiers, clustering, topic models, item embeddings and recommenders."""
