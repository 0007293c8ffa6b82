"""Statistical models of weekly sales: indexes, trends, forecasts, regressions and store segmentation."""
