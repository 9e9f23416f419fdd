"""Model training and scoring with MLlib: preprocessing, learners, metrics, and the recipes that combine them."""
