"""Models trained on race results: outcome prediction, driver and car effects, and season clustering."""
