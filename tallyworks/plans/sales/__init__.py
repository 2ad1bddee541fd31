"""Raw sales and forecasts: aggregations, forecast accuracy and late-arriving data."""
