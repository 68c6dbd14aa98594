"""Models trained on ride data: tariffs, predictions, forecasts and taxi stand placement."""
