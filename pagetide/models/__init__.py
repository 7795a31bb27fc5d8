"""Models trained on page data: bot scoring, author segmentation and volume forecasting."""
