"""ML models for spam, churn, segmentation, recommendations, traffic, topics and authorship."""
