"""Text metrics and classifiers for messages, posts, feedback and articles."""
