"""Rating, forecasting and clustering models fitted to the warehouse tables."""
