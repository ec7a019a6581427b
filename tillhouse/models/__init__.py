"""Models trained on sales: segmentation, risk, forecasting, recommendations and lifetime value."""
