"""The retail models: staging views, dimensions and facts."""
