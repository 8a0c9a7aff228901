"""Rating, forecasting and clustering models trained on race results."""
