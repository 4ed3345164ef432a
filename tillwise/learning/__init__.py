"""Models trained on the shop's history: propensity, segmentation, recommendation, forecasting and attribution."""
