"""The denormalized dashboard extract and the datasets for each chart."""
