"""Models for customer segmentation and churn prediction."""
