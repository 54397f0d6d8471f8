"""Classifiers: a linear model on TF-IDF features and three neural networks."""
