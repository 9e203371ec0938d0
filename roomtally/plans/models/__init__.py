"""Models trained on room data: risk prediction, volume forecasting and user segmentation."""
