"""Models trained on traffic data and the device catalog."""
